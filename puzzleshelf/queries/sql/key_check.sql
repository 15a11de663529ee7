WITH yielded (table_name, parent_key, slot_value, row_no) AS (
    SELECT 'video', video_id, '', row_no FROM accepted WHERE NOT is_extra
    UNION ALL SELECT 'video_host', video_id, unnest(hosts), row_no FROM accepted WHERE NOT is_extra
    UNION ALL SELECT 'puzzle', puzzle_id::VARCHAR, '', row_no FROM accepted
    UNION ALL SELECT 'puzzle_subtype', puzzle_id::VARCHAR, unnest(subtypes), row_no FROM accepted
    UNION ALL SELECT 'puzzle_setter', puzzle_id::VARCHAR, unnest(setters), row_no FROM accepted
)
SELECT table_name, parent_key, slot_value, count(*) AS n_copies,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM yielded WHERE parent_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
