WITH numbered AS (
    SELECT request_id, table_name, s.facet, s.choice, min(place) AS place
    FROM (SELECT request_id, table_name, unnest(selections) AS s,
                 generate_subscripts(selections, 1) AS place FROM requests)
    GROUP BY ALL
), worded AS (
    SELECT request_id,
           bool_and(choice IS NOT NULL AND coalesce(
               facet IN ('Solver', 'Setter', 'Constraints')
               OR facet = 'Type' AND table_name = 'pencil_puzzles', false)) AS is_offered,
           list(facet || if(facet = 'Type', ' = "', ' contains "') || choice || '"'
                ORDER BY place) AS clauses
    FROM numbered GROUP BY ALL
)
SELECT request_id,
       coalesce(is_offered, true) AND coalesce(table_name IN (
           'sudoku_puzzles', 'gas_puzzles', 'not_gas_puzzles', 'pencil_puzzles', 'crossword_puzzles'
       ), false) AS is_valid,
       CASE WHEN NOT is_valid THEN NULL
            WHEN clauses IS NULL THEN ''
            WHEN len(clauses) = 1 THEN 'where ' || clauses[1]
            ELSE 'where ' || array_to_string(clauses[:-2], ', ') || ' and ' || clauses[-1]
       END AS description
FROM requests LEFT JOIN worded USING (request_id)
