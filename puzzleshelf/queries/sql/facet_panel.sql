SELECT table_name, facet, facet_value,
       (list_position(['Type', 'Solver', 'Setter', 'Constraints'], facet)
           - if(table_name = 'pencil_puzzles', 0, 1))::INT AS facet_no,
       count(*) AS n_rows, row_number() OVER (w ORDER BY count(*) DESC, facet_value)::INT AS place,
       least(count(*) OVER w, 1200)::INT AS n_kept, count(*) OVER w > 1200 AS is_truncated
FROM membership JOIN tags USING (puzzle_id)
GROUP BY table_name, facet, facet_value
WINDOW w AS (PARTITION BY table_name, facet)
QUALIFY place <= 1200
