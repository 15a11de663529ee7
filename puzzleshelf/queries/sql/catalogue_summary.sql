SELECT 'visible' AS kind, 5 AS n_objects, count(*) AS n_rows,
       format('{:,} rows in 5 tables', count(*)) AS summary_text
FROM membership
UNION ALL
SELECT 'hidden', 6, n, format('{:,} rows in 6 hidden tables', n)
FROM (SELECT 1 + (SELECT count(*) FROM video) + (SELECT count(*) FROM video_host)
               + (SELECT count(*) FROM puzzle) + (SELECT count(*) FROM puzzle_subtype)
               + (SELECT count(*) FROM puzzle_setter) AS n)
UNION ALL SELECT 'view', 1, NULL, '1 view'
