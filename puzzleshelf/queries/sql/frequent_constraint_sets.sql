WITH RECURSIVE needed AS (
    SELECT greatest(5, count(DISTINCT puzzle_id) / 1000) AS n FROM constrained
), held (puzzle_id, subtypes) AS (
    SELECT DISTINCT puzzle_id, []::VARCHAR[] FROM constrained
    UNION ALL
    SELECT puzzle_id, list_append(subtypes, subtype) FROM held JOIN constrained USING (puzzle_id)
    WHERE len(subtypes) = 0 OR subtype > subtypes[-1]
    QUALIFY count(*) OVER (PARTITION BY subtypes, subtype) >= (SELECT n FROM needed)
), frequent AS (
    SELECT subtypes, len(subtypes)::INT AS set_size, count(*) AS n_puzzles
    FROM held WHERE len(subtypes) > 0 GROUP BY subtypes
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM frequent larger
    WHERE larger.set_size > f.set_size AND list_has_all(larger.subtypes, f.subtypes)) AS is_maximal
FROM frequent f
