SELECT 'video_host' AS child_table, video_id AS missing_key, host AS child_value
FROM video_host ANTI JOIN video USING (video_id)
UNION ALL SELECT 'puzzle', video_id, puzzle_id::VARCHAR FROM puzzle ANTI JOIN video USING (video_id)
UNION ALL SELECT 'puzzle_subtype', puzzle_id::VARCHAR, subtype
FROM puzzle_subtype ANTI JOIN puzzle USING (puzzle_id)
UNION ALL SELECT 'puzzle_setter', puzzle_id::VARCHAR, setter
FROM puzzle_setter ANTI JOIN puzzle USING (puzzle_id)
