SELECT host, subtype, count(*) AS n_puzzles,
       row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, subtype)::INT AS place,
       host_puzzles, count(*) / host_puzzles AS puzzle_share
FROM (SELECT host, puzzle_id, count(*) OVER (PARTITION BY host) AS host_puzzles
      FROM sudoku JOIN hosted USING (video_id))
JOIN constrained USING (puzzle_id)
GROUP BY host, subtype, host_puzzles QUALIFY place <= 25
