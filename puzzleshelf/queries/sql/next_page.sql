SELECT direction, ((i + 99) // 100)::INT AS page_no, ((i - 1) % 100 + 1)::INT AS place, puzzle_id,
       video_minutes, page_no * 100 < (SELECT count(*) FROM sudoku) AS has_next
FROM (
    SELECT 'asc' AS direction, puzzle_id, video_minutes,
           row_number() OVER (ORDER BY video_minutes NULLS FIRST, puzzle_id) AS i
    FROM sudoku
    UNION ALL
    SELECT 'desc', puzzle_id, video_minutes,
           row_number() OVER (ORDER BY video_minutes DESC NULLS LAST, puzzle_id)
    FROM sudoku
) WHERE i <= 500
