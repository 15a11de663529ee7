SELECT collection_name, n + 1 AS gap_from,
       lead(n) OVER (PARTITION BY collection_name ORDER BY n) - 1 AS gap_to,
       gap_to - n AS n_missing
FROM (SELECT coalesce(collection_name, '') AS collection_name, try_cast(gas_num AS BIGINT) AS n
      FROM puzzle WHERE super_category = 'Sudoku' AND gas_num SIMILAR TO '[0-9]{1,18}')
QUALIFY n_missing > 0
