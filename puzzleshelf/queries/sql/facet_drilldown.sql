SELECT puzzle_id, puzzle_title, video_date, solvers, setters, subtypes FROM wide
WHERE super_category = 'Sudoku'
  AND video_id IN (SELECT video_id FROM video_host WHERE host = 'Brannoc')
  AND puzzle_id IN (SELECT puzzle_id FROM puzzle_subtype WHERE subtype = 'Lantern Lines')
  AND puzzle_id IN (SELECT puzzle_id FROM puzzle_subtype WHERE subtype = 'Pebble Loops')
