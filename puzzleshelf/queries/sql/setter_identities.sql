WITH RECURSIVE links (a, b) AS (
    SELECT setter, setter FROM puzzle_setter
    UNION ALL SELECT unnest([setter, aka]), unnest([aka, setter]) FROM puzzle_setter WHERE aka <> ''
), reached (a, b) AS (
    SELECT a, a FROM links
    UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
), members AS (
    SELECT a AS setter_name, min(b) AS identity_name, count(*) AS n_names FROM reached GROUP BY a
)
SELECT setter_name, identity_name, n_names, n_puzzles
FROM members JOIN (
    SELECT identity_name, count(DISTINCT puzzle_id) AS n_puzzles
    FROM members JOIN puzzle_setter ON setter = setter_name GROUP BY ALL
) USING (identity_name)
