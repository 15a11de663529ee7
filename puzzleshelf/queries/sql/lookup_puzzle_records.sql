WITH lists AS (
    SELECT puzzle_id,
           string_agg(facet_value, ', ' ORDER BY facet_value) FILTER (facet = 'Solver') AS solvers,
           string_agg(facet_value, ', ' ORDER BY facet_value) FILTER (facet = 'Setter') AS setters,
           string_agg(facet_value, ', ' ORDER BY facet_value) FILTER (facet = 'Constraints')
               AS subtypes
    FROM tags GROUP BY ALL
)
SELECT e.puzzle_id,
       CASE WHEN p.puzzle_id IS NULL THEN 'no_puzzle'
            WHEN v.video_id IS NULL THEN 'no_video' ELSE 'found' END AS outcome,
       p.* EXCLUDE (puzzle_id), video_title, video_date, length_seconds, video_link,
       CASE WHEN v.video_id IS NOT NULL THEN solvers END AS solvers, setters, subtypes
FROM (SELECT DISTINCT puzzle_id FROM cell_edits) e
LEFT JOIN puzzle p ON p.puzzle_id = e.puzzle_id
LEFT JOIN video v ON v.video_id = p.video_id
LEFT JOIN lists ON lists.puzzle_id = p.puzzle_id
