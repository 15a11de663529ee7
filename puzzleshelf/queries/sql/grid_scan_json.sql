SELECT fetch_id, row_no, len(line)::INT AS n_cells,
       coalesce(array_to_string(line, '|'), '') AS cells
FROM (SELECT fetch_id, unnest(grid) AS line, (generate_subscripts(grid, 1) - 1)::INT AS row_no
      FROM fetched)
