SELECT puzzle_id, 9 AS n_keys, puzzle_title, video_date, solvers, setters, subtypes, href,
       video_minutes
FROM wide WHERE super_category = 'Crossword'
