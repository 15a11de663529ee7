WITH clickable AS (
    SELECT puzzle_id, facet AS clicked_facet, facet_value AS clicked_value,
           count(*) OVER (PARTITION BY facet, facet_value) AS n_selected
    FROM sudoku JOIN tags USING (puzzle_id)
)
SELECT clicked_facet, clicked_value, facet,
       row_number() OVER (PARTITION BY clicked_facet, clicked_value, facet
                          ORDER BY count(*) DESC, facet_value)::INT AS place,
       facet_value, count(*) AS n_rows, n_selected
FROM clickable JOIN tags USING (puzzle_id)
GROUP BY clicked_facet, clicked_value, facet, facet_value, n_selected QUALIFY place <= 5
