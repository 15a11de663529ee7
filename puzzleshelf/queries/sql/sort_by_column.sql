SELECT puzzle_id, puzzle_title, video_minutes,
       row_number() OVER (ORDER BY puzzle_title, puzzle_id) AS title_place,
       row_number() OVER (ORDER BY video_minutes DESC NULLS LAST, puzzle_id) AS length_place
FROM listed
