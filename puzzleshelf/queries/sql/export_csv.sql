SELECT puzzle_id, puzzle_title, video_date, gas_date, nullif(gas_num, '') AS gas_num, solvers,
       setters, subtypes, video_title AS caption
FROM wide WHERE super_category = 'Sudoku' AND gas_date IS NOT NULL
