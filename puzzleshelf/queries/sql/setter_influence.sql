WITH RECURSIVE partners AS (
    SELECT a.setter, b.setter AS partner, count(*) AS weight
    FROM puzzle_setter a JOIN puzzle_setter b ON a.puzzle_id = b.puzzle_id AND a.setter <> b.setter
    GROUP BY ALL
), people AS (
    SELECT setter, count(*) AS n_partners, sum(weight)::BIGINT AS total_weight,
           count(*) OVER () AS n
    FROM partners GROUP BY setter
), scores (setter, step, score) AS (
    SELECT setter, 0, 1 / n FROM people
    UNION ALL
    SELECT partner, step + 1, 0.15 / n + 0.85 * sum(score * weight / total_weight)
    FROM scores JOIN people USING (setter) JOIN partners USING (setter)
    WHERE step < 20 GROUP BY partner, step, n
)
SELECT setter, n_partners, total_weight, score FROM people JOIN scores USING (setter)
WHERE step = 20
