SELECT table_name, page_no, count(*)::INT AS n_rows, max(puzzle_id) AS first_id,
       min(puzzle_id) AS last_id, page_no < max(page_no) OVER (PARTITION BY table_name) AS has_next
FROM (SELECT *, (row_number() OVER (PARTITION BY table_name ORDER BY puzzle_id DESC) + 99) // 100
                    AS page_no
      FROM membership)
GROUP BY table_name, page_no
