WITH clauses AS (
    SELECT puzzle_id, video_minutes BETWEEN 20 AND 60 AS one,
           (SELECT count(*) FROM puzzle_subtype c WHERE c.puzzle_id = s.puzzle_id)
               >= (SELECT count(*) FROM puzzle_setter c WHERE c.puzzle_id = s.puzzle_id) AS two,
           source_name <> '' OR video_date - gas_date > 30 AS three
    FROM sudoku s
)
SELECT 0 AS removed_clause, count(*) AS n_rows, max(puzzle_id) AS newest_id
FROM clauses WHERE one AND two AND three
UNION ALL SELECT 1, count(*), max(puzzle_id) FROM clauses WHERE two AND three
UNION ALL SELECT 2, count(*), max(puzzle_id) FROM clauses WHERE one AND three
UNION ALL SELECT 3, count(*), max(puzzle_id) FROM clauses WHERE one AND two
