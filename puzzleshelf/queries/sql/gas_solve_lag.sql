SELECT month_start, count(*) AS n_puzzles, count(*) FILTER (waited < 0) AS n_negative,
       avg(waited) AS mean_lag,
       list(waited ORDER BY waited)[(count(*) + 1) // 2] AS median_lag,
       list(waited ORDER BY waited)[(count(*) * 9 + 9) // 10] AS p90_lag,
       max(waited) AS max_lag
FROM (SELECT date_trunc('month', video_date)::DATE AS month_start,
             (video_date - gas_date)::INT AS waited
      FROM sudoku WHERE gas_date IS NOT NULL)
GROUP BY month_start
