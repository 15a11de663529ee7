WITH required (table_name, column_name) AS (
    SELECT 'video',
           unnest(['video_title', 'video_type', 'super_category', 'length_seconds', 'video_date'])
    UNION ALL
    SELECT 'puzzle', unnest(['puzzle_title', 'puzzle_type', 'super_category', 'puzzle_id'])
), checked AS (
    SELECT table_name, column_name, row_no,
           CASE column_name
               WHEN 'video_title' THEN video_title WHEN 'video_type' THEN video_type
               WHEN 'super_category' THEN super_category WHEN 'length_seconds' THEN length_seconds
               WHEN 'video_date' THEN video_day::VARCHAR WHEN 'puzzle_title' THEN puzzle_title
               WHEN 'puzzle_type' THEN video_type ELSE puzzle_id::VARCHAR END AS cell
    FROM required LEFT JOIN accepted ON table_name = 'puzzle' OR NOT is_extra
)
SELECT table_name, column_name, count(row_no) AS n_checked,
       count(row_no) FILTER (cell IS NULL) AS n_violations,
       min(row_no) FILTER (cell IS NULL) AS first_row_no
FROM checked GROUP BY ALL
