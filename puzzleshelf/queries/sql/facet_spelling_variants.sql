WITH spellings (facet, spelling, n_rows) AS (
    SELECT 'Solver', host, count(*) FROM video_host GROUP BY host
    UNION ALL SELECT 'Setter', setter, count(*) FROM puzzle_setter GROUP BY setter
    UNION ALL SELECT 'Constraints', subtype, count(*) FROM puzzle_subtype GROUP BY subtype
)
SELECT *, (sum(n_rows) OVER alike)::BIGINT AS group_rows,
       first_value(spelling) OVER (alike ORDER BY n_rows DESC, spelling) AS usual_spelling
FROM spellings
WINDOW alike AS (
    PARTITION BY facet, regexp_replace(trim(lower(nfc_normalize(spelling)), ' '), ' +', ' ', 'g'))
QUALIFY count(*) OVER alike > 1
