SELECT puzzle_id, puzzle_title, video_date, solvers, setters, subtypes,
       video_title AS caption, img_src, href, video_length, video_minutes
FROM wide WHERE super_category = 'Crossword'
