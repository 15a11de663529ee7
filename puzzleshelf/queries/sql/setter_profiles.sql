WITH credited AS (SELECT * FROM listed JOIN puzzle_setter USING (puzzle_id)),
related AS (
    SELECT setter, count(*) FILTER (facet = 'Setter') - 1 AS n_partners,
           first(facet_value ORDER BY n DESC, facet_value)
               FILTER (facet = 'Constraints') AS top_subtype,
           first(facet_value ORDER BY n DESC, facet_value) FILTER (facet = 'Solver') AS top_solver
    FROM (SELECT setter, facet, facet_value, count(*) AS n
          FROM credited JOIN tags USING (puzzle_id) GROUP BY ALL)
    GROUP BY setter
)
SELECT setter, count(*) AS n_puzzles, count(DISTINCT video_id) AS n_videos,
       count(gas_date) FILTER (super_category = 'Sudoku') AS n_gas,
       min(video_date) AS first_date, max(video_date) AS last_date,
       n_partners, top_subtype, top_solver
FROM credited JOIN related USING (setter) GROUP BY ALL
