WITH ranked AS (
    SELECT facet, facet_value, count(*) AS n_rows,
           row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, facet_value)::INT AS place
    FROM sudoku JOIN constrained USING (puzzle_id) JOIN tags USING (puzzle_id)
    WHERE subtype = 'Lantern Lines' GROUP BY facet, facet_value
), searches (facet, typed) AS (
    VALUES ('Solver', 'Quillon'), ('Setter', 'KORV'), ('Constraints', 'lantern')
)
SELECT ranked.*, facet_value = typed AS is_exact FROM ranked JOIN searches USING (facet)
WHERE place <= 1200 AND NOT (facet = 'Constraints' AND facet_value = 'Lantern Lines')
  AND contains(translate(facet_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               lower(typed))
