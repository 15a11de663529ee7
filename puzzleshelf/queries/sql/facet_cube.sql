SELECT super_category, video_year, host, subtype,
       count(DISTINCT puzzle_id) AS n_puzzles, count(DISTINCT video_id) AS n_videos
FROM listed LEFT JOIN video_host USING (video_id) LEFT JOIN puzzle_subtype USING (puzzle_id)
GROUP BY CUBE (super_category, video_year, host, subtype)
HAVING n_puzzles > 0
   AND (host IS NOT NULL OR grouping(host) = 1) AND (subtype IS NOT NULL OR grouping(subtype) = 1)
