SELECT 'video_host' AS child_table, video_id AS parent_key, host AS child_value,
       video_title AS parent_label
FROM video_host LEFT JOIN video USING (video_id)
UNION ALL SELECT 'puzzle', video_id, puzzle_id::VARCHAR, video_title
FROM puzzle LEFT JOIN video USING (video_id)
UNION ALL SELECT 'puzzle_subtype', puzzle_id::VARCHAR, subtype, puzzle_title
FROM puzzle_subtype LEFT JOIN puzzle USING (puzzle_id)
UNION ALL SELECT 'puzzle_setter', puzzle_id::VARCHAR, setter, puzzle_title
FROM puzzle_setter LEFT JOIN puzzle USING (puzzle_id)
