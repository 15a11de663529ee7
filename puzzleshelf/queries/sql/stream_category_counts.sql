WITH live AS (
    SELECT coalesce(new_text, super_category) AS category, count(*) AS n_live,
           count(*) FILTER (new_text <> super_category) AS n_moved_in
    FROM puzzle ANTI JOIN deleted_puzzles USING (puzzle_id)
    LEFT JOIN (FROM latest_cells WHERE column_name = 'super_category') USING (puzzle_id)
    GROUP BY ALL
), earlier AS (SELECT super_category AS category, count(*) AS n_stored FROM puzzle GROUP BY ALL)
SELECT category AS super_category, coalesce(n_stored, 0) AS n_stored, coalesce(n_live, 0) AS n_live,
       coalesce(n_moved_in, 0) AS n_moved_in
FROM earlier FULL JOIN live USING (category)
