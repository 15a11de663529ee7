SELECT puzzle_id, min(puzzle_id) OVER same AS first_puzzle_id, count(*) OVER same AS n_copies,
       count(DISTINCT video_id) OVER same AS n_videos
FROM puzzle
JOIN (SELECT puzzle_id, list(setter ORDER BY setter) AS team FROM puzzle_setter GROUP BY ALL)
    USING (puzzle_id)
WHERE trim(puzzle_title, ' ') <> ''
WINDOW same AS (PARTITION BY team, translate(
    trim(puzzle_title, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
QUALIFY n_copies > 1
