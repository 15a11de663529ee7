WITH shown AS (
    SELECT super_category AS category, gas_day FROM loaded
    WHERE video_id IN (SELECT video_id FROM loaded WHERE NOT is_extra)
      AND super_category IN ('Sudoku', 'Crossword', 'Pencil Puzzles')
)
SELECT 'rejects' AS table_name, count(*) AS n_rows FROM sheet_rows ANTI JOIN loaded USING (row_no)
UNION ALL SELECT 'puzzle', count(*) FROM loaded
UNION ALL SELECT 'video', count(*) FROM loaded WHERE NOT is_extra
UNION ALL SELECT 'video_host', count(*) FROM (SELECT unnest(hosts) FROM loaded WHERE NOT is_extra)
UNION ALL SELECT 'puzzle_subtype', count(*) FROM (SELECT unnest(subtypes) FROM loaded)
UNION ALL SELECT 'puzzle_setter', count(*) FROM (SELECT unnest(setters) FROM loaded)
UNION ALL SELECT 'all_puzzles', count(*) FROM shown
UNION ALL SELECT 'sudoku_puzzles', count(*) FROM shown WHERE category = 'Sudoku'
UNION ALL SELECT 'gas_puzzles', count(gas_day) FROM shown WHERE category = 'Sudoku'
UNION ALL SELECT 'not_gas_puzzles', count(*) - count(gas_day) FROM shown WHERE category = 'Sudoku'
UNION ALL SELECT 'pencil_puzzles', count(*) FROM shown WHERE category = 'Pencil Puzzles'
UNION ALL SELECT 'crossword_puzzles', count(*) FROM shown WHERE category = 'Crossword'
