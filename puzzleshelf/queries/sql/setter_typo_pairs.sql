WITH counted AS (SELECT setter, count(*) AS n FROM puzzle_setter GROUP BY setter),
shortened AS (
    SELECT setter, i, left(setter, i - 1) || substr(setter, i + 1) AS rest
    FROM (SELECT setter, unnest(generate_series(1, length(setter))) AS i FROM counted)
), near (x, y) AS (
    SELECT a.setter, b.setter FROM shortened a JOIN shortened b USING (i, rest)
    UNION SELECT setter, rest FROM shortened
    UNION SELECT rest, setter FROM shortened
)
SELECT x AS common_name, y AS rare_name, a.n AS common_rows, b.n AS rare_rows
FROM near JOIN counted a ON a.setter = x JOIN counted b ON b.setter = y
WHERE a.n > b.n OR (a.n = b.n AND x < y)
