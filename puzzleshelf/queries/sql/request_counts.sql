SELECT request_id, count(puzzle_id) AS n_rows,
       format('{:,} {}', n_rows, if(n_rows = 1, 'row', 'rows')) AS heading
FROM requests LEFT JOIN request_matches USING (request_id) GROUP BY request_id
