WITH cells (table_name, column_name, cell, is_found) AS (
    SELECT 'video', 'video_type', video_type, video_type = 'Pocket Sudoku' FROM video
    UNION ALL SELECT 'video', 'super_category', super_category, super_category = 'Crossword'
    FROM video
    UNION ALL SELECT 'video', 'video_date', video_date::VARCHAR,
                     video_date::VARCHAR LIKE '2024-03-%'
    FROM video
    UNION ALL SELECT 'video_host', 'host', host, host = 'Yvaro' FROM video_host
    UNION ALL SELECT 'puzzle', 'puzzle_type', puzzle_type, puzzle_type = 'Mosswalk' FROM puzzle
    UNION ALL SELECT 'puzzle', 'super_category', super_category, super_category = 'Pencil Puzzles'
    FROM puzzle
    UNION ALL SELECT 'puzzle', 'source_name', source_name, source_name = 'Teapot Gazette'
    FROM puzzle
    UNION ALL SELECT 'puzzle', 'collection_name', collection_name, collection_name = 'Harbour Pack'
    FROM puzzle
    UNION ALL SELECT 'puzzle_subtype', 'subtype', subtype, subtype = 'Ember Dots'
    FROM puzzle_subtype
    UNION ALL SELECT 'puzzle_setter', 'setter', setter, setter = 'Muglim Droswikorv'
    FROM puzzle_setter
)
SELECT table_name, column_name, count(*) FILTER (is_found) AS n_matching, count(*) AS n_stored,
       count(*) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct
FROM cells GROUP BY ALL
