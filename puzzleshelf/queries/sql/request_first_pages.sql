SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY puzzle_id DESC)::INT AS place,
       puzzle_id, count(*) OVER (PARTITION BY request_id) > 100 AS has_next
FROM request_matches QUALIFY place <= 100
