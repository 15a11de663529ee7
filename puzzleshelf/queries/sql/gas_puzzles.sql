SELECT puzzle_id, puzzle_title, video_date, gas_date, gas_num, solvers, setters, subtypes,
       video_title AS caption, img_src, href, video_length, video_minutes
FROM wide WHERE super_category = 'Sudoku' AND gas_date IS NOT NULL
