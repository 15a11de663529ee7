WITH uses AS (SELECT *, count(*) OVER (PARTITION BY subtype) AS n FROM constrained)
SELECT a.subtype AS subtype_a, b.subtype AS subtype_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT puzzle_id) FROM constrained) / (a.n * b.n) AS lift,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM uses a JOIN uses b ON a.puzzle_id = b.puzzle_id AND a.subtype < b.subtype
GROUP BY a.subtype, b.subtype, a.n, b.n
