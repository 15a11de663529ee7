WITH entries AS (
    SELECT request_id, facet, facet_value, count(*) AS n_rows,
           row_number() OVER (w ORDER BY count(*) DESC, facet_value)::INT AS place,
           count(*) OVER w AS n_values
    FROM request_matches JOIN tags USING (puzzle_id)
    GROUP BY request_id, facet, facet_value
    WINDOW w AS (PARTITION BY request_id, facet)
)
SELECT request_id, facet, facet_value, place, n_rows, clicked IS NOT NULL AS is_selected,
       least(n_values, 1200)::INT AS n_kept, n_values > 1200 AS is_truncated, n_matching
FROM entries
JOIN (SELECT request_id, count(*) AS n_matching FROM request_matches GROUP BY ALL)
    USING (request_id)
LEFT JOIN (SELECT *, true AS clicked FROM clicks) USING (request_id, facet, facet_value)
WHERE place <= 5 OR (clicked AND place <= 1200)
