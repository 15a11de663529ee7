WITH usable AS (
    SELECT fetch_id, sheet_id, header, records, lag(fetch_id) OVER w AS previous_fetch_id,
           lag(header) OVER w AS previous_header, lag(records) OVER w AS previous_records
    FROM fetched WHERE verdict = 'ok'
    WINDOW w AS (PARTITION BY sheet_id ORDER BY fetched_at, fetch_id)
), lost AS (
    SELECT fetch_id, count(*) AS n FROM (
        SELECT fetch_id, unnest(previous_records) FROM usable
        EXCEPT ALL SELECT fetch_id, unnest(records) FROM usable
    ) GROUP BY fetch_id
)
SELECT fetch_id, sheet_id, previous_fetch_id,
       len(records) - coalesce(len(previous_records), 0) + coalesce(n, 0) AS n_added,
       coalesce(n, 0) AS n_removed,
       header IS DISTINCT FROM previous_header OR n_added + n_removed > 0 AS needs_rebuild
FROM usable LEFT JOIN lost USING (fetch_id)
