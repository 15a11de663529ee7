WITH families AS (
    SELECT min(puzzle_id) AS family_id, count(*) AS n_puzzles, rules
    FROM (SELECT puzzle_id, list(subtype ORDER BY subtype) AS rules FROM constrained GROUP BY ALL)
    GROUP BY rules
), members AS (SELECT family_id, n_puzzles, len(rules) AS n, unnest(rules) AS subtype FROM families)
SELECT a.family_id AS family_a, b.family_id AS family_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       a.n_puzzles AS n_puzzles_a, b.n_puzzles AS n_puzzles_b
FROM members a JOIN members b ON a.subtype = b.subtype AND a.family_id < b.family_id
GROUP BY a.family_id, b.family_id, a.n, b.n, a.n_puzzles, b.n_puzzles
HAVING 4 * count(*) >= 3 * (a.n + b.n - count(*))
