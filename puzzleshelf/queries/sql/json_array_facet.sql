SELECT table_name, column_name, facet_value, count(*) AS n_rows,
       row_number() OVER (w ORDER BY count(*) DESC, facet_value)::INT AS place,
       count(*) OVER w > 1200 AS is_truncated
FROM (SELECT table_name, column_name, unnest(list_distinct(elements)) AS facet_value
      FROM decoded_cells)
GROUP BY table_name, column_name, facet_value
WINDOW w AS (PARTITION BY table_name, column_name)
QUALIFY place <= 1200
