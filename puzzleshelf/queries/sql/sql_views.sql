SELECT super_category, puzzle_type, count(*) AS n_puzzles, count(DISTINCT video_id) AS n_videos,
       count(*) FILTER (puzzle_id IN (SELECT puzzle_id FROM puzzle_setter)) AS n_with_setter,
       count(*) FILTER (puzzle_id IN (SELECT puzzle_id FROM constrained)) AS n_with_subtype,
       max(video_date) AS latest_date, max(video_minutes) AS max_minutes
FROM listed JOIN hosted USING (video_id)
WHERE host = 'Velmira' AND video_date >= DATE '2021-01-01' AND video_minutes >= 20
  AND contains(video_title, 'Tonight''s')
GROUP BY super_category, puzzle_type
