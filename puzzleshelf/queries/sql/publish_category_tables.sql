SELECT table_name, puzzle_id, puzzle_title, video_date,
       CASE WHEN table_name = 'gas_puzzles' THEN gas_date END AS gas_date,
       CASE WHEN table_name = 'gas_puzzles' THEN gas_num END AS gas_num,
       CASE WHEN table_name = 'pencil_puzzles' THEN puzzle_type END AS puzzle_type,
       solvers, setters, subtypes, href, video_minutes
FROM wide JOIN membership USING (puzzle_id)
