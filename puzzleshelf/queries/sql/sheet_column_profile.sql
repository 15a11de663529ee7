WITH cells AS (
    SELECT column_name, cell
    FROM sheet_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), commonest AS (
    SELECT column_name, cell AS top_value, count(*) AS n FROM cells WHERE cell <> ''
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, cell) = 1
)
SELECT column_name, count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (starts_with(cell, ' ') OR ends_with(cell, ' ')) AS n_padded,
       count(DISTINCT nullif(cell, '')) AS n_distinct,
       coalesce(max(length(cell)), 0)::INT AS max_chars, top_value, coalesce(n, 0) AS top_count
FROM cells LEFT JOIN commonest USING (column_name) GROUP BY ALL
