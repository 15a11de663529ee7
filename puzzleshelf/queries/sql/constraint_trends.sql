WITH yearly AS (
    SELECT subtype, video_year, count(*) AS n_puzzles, count(*) / total AS year_share,
           rank() OVER (PARTITION BY video_year ORDER BY count(*) DESC)::INT AS year_rank
    FROM (SELECT puzzle_id, video_year, count(*) OVER (PARTITION BY video_year) AS total
          FROM sudoku)
    JOIN constrained USING (puzzle_id)
    GROUP BY subtype, video_year, total
)
SELECT y.*, p.year_share AS previous_share, p.year_rank AS previous_rank,
       min(y.video_year) OVER (PARTITION BY y.subtype) AS first_year
FROM yearly y LEFT JOIN yearly p ON p.subtype = y.subtype AND p.video_year = y.video_year - 1
