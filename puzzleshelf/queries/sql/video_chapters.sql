WITH starts AS (
    SELECT puzzle_id, video_id, length_seconds, CASE
        WHEN video_offset IS NULL THEN 0
        WHEN video_offset SIMILAR TO '[0-9]{1,9}' THEN video_offset::BIGINT
        WHEN video_offset SIMILAR TO '([0-9]{1,9}h)?([0-9]{1,9}m)?([0-9]{1,9}s)?'
        THEN ('0' || regexp_extract(video_offset, '([0-9]+)h', 1))::BIGINT * 3600
           + ('0' || regexp_extract(video_offset, '([0-9]+)m', 1))::BIGINT * 60
           + ('0' || regexp_extract(video_offset, '([0-9]+)s', 1))::BIGINT END AS start_seconds
    FROM puzzle JOIN video USING (video_id)
)
SELECT puzzle_id, video_id, start_seconds, row_number() OVER w AS chapter_no,
       coalesce(lead(start_seconds) OVER w, length_seconds) AS end_seconds
FROM starts WHERE start_seconds IS NOT NULL
WINDOW w AS (PARTITION BY video_id ORDER BY start_seconds, puzzle_id)
UNION ALL SELECT puzzle_id, video_id, NULL, NULL, NULL FROM starts WHERE start_seconds IS NULL
