WITH judged AS (
    SELECT *, contains(cell['Link YT'], 'v=') AS is_accepted,
           is_accepted AND NOT contains(cell['Video Title'], '[extra puzzle]') AS is_primary,
           cell['Link YT'] || cell['Video Title'] IS NULL
           OR is_accepted AND (
               cell['Puzzle Title'] || cell['Video Type'] || cell['Supercat'] IS NULL
               OR (cell['Sr. No.'] SIMILAR TO '[0-9]{1,18}') IS NOT TRUE)
           OR is_primary AND (
               (cell['Date'] SIMILAR TO '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') IS NOT TRUE
               OR try_strptime(cell['Date'], '%d-%b-%Y') IS NULL) AS is_bad
    FROM fetched_records
), totals AS (
    SELECT fetch_id, bool_or(is_bad) AS has_bad_row,
           count(*) FILTER (is_accepted) AS n_accepted, count(*) FILTER (is_primary) AS n_primary,
           count(DISTINCT try_cast(cell['Sr. No.'] AS BIGINT)) FILTER (is_accepted) AS n_serials,
           count(DISTINCT regexp_extract(cell['Link YT'], 'v=([^&]*)', 1))
               FILTER (is_primary) AS n_video_ids
    FROM judged GROUP BY ALL
), slots AS (
    SELECT fetch_id, row_no, entry.value AS slot_value,
           CASE WHEN entry.key SIMILAR TO 'Host [1-3]' AND is_primary THEN 'host'
                WHEN entry.key SIMILAR TO 'Setter [1-5]' THEN 'setter'
                WHEN entry.key SIMILAR TO 'Constraint 1|[2-9]|1[0-2]' THEN 'subtype' END AS kind
    FROM (SELECT *, unnest(map_entries(cell)) AS entry FROM judged WHERE is_accepted)
)
SELECT fetch_id,
       CASE WHEN verdict = 'unreadable' THEN 'unreadable'
            WHEN verdict <> 'ok' THEN 'bad_header'
            WHEN has_bad_row THEN 'bad_row'
            WHEN n_serials < n_accepted OR n_video_ids < n_primary OR repeats_slot
            THEN 'duplicate_key'
            ELSE 'built' END AS outcome,
       CASE WHEN outcome = 'built' THEN coalesce(n_accepted, 0) END AS n_puzzles,
       CASE WHEN outcome = 'built' THEN coalesce(n_primary, 0) END AS n_videos
FROM fetched LEFT JOIN totals USING (fetch_id) LEFT JOIN (
    SELECT DISTINCT fetch_id, true AS repeats_slot FROM slots
    WHERE kind IS NOT NULL AND slot_value <> ''
    GROUP BY fetch_id, row_no, kind, slot_value HAVING count(*) > 1
) USING (fetch_id)
