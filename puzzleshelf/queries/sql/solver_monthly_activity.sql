SELECT *, (sum(total_seconds) OVER (PARTITION BY host ORDER BY month_start))::BIGINT
              AS running_seconds
FROM (
    SELECT host, date_trunc('month', video_date)::DATE AS month_start, count(*) AS n_videos,
           sum(coalesce(n, 0))::BIGINT AS n_puzzles,
           sum(coalesce(length_seconds, 0))::BIGINT AS total_seconds,
           count(*) - count(length_seconds) AS n_unknown_length
    FROM hosted JOIN video USING (video_id)
    LEFT JOIN (SELECT video_id, count(*) AS n FROM puzzle GROUP BY ALL) USING (video_id)
    GROUP BY ALL
)
