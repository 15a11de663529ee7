SELECT puzzle_id, puzzle_type, super_category, video_date, gas_date, gas_num,
       solvers, puzzle_title, setters, subtypes,
       video_title AS caption, img_src, href, video_length, video_minutes
FROM wide
