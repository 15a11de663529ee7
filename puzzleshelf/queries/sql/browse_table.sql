WITH kept AS (
    SELECT * FROM sudoku
    WHERE video_date >= DATE '2020-01-01' AND length_seconds <= 3600
      AND video_id IN (SELECT video_id FROM video_host WHERE host = 'Brannoc')
)
SELECT 'count' AS section, 1 AS place, NULL::VARCHAR AS label, count(*) AS n_rows,
       NULL::BOOLEAN AS is_selected, NULL::BIGINT AS puzzle_id
FROM kept
UNION ALL
SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, facet_value)::INT AS i,
       facet_value, count(*), facet = 'Solver' AND facet_value = 'Brannoc', NULL
FROM kept JOIN tags USING (puzzle_id) GROUP BY facet, facet_value QUALIFY i <= 1200
UNION ALL
SELECT 'page', row_number() OVER (ORDER BY video_date DESC, puzzle_id)::INT AS i, puzzle_title,
       NULL, NULL, puzzle_id
FROM kept QUALIFY i <= 100
