WITH edited AS (
    SELECT puzzle_id, map(list(column_name), list(new_text)) AS cell FROM latest_cells GROUP BY ALL
), moments AS (
    SELECT 'before' AS moment, puzzle_id, video_id, gas_date,
           puzzle_title, puzzle_type, super_category, source_name, gas_num
    FROM puzzle
    UNION ALL
    SELECT 'after', puzzle_id, video_id, gas_date, coalesce(cell['puzzle_title'], puzzle_title),
           coalesce(cell['puzzle_type'], puzzle_type),
           coalesce(cell['super_category'], super_category),
           coalesce(cell['source_name'], source_name),
           if(cell['gas_num'] IS NULL, gas_num, nullif(cell['gas_num'], ''))
    FROM puzzle LEFT JOIN edited USING (puzzle_id) ANTI JOIN deleted_puzzles USING (puzzle_id)
), placed AS (
    SELECT m.*, v.video_date, unnest(CASE m.super_category
        WHEN 'Sudoku' THEN ['sudoku_puzzles', if(gas_date IS NULL, 'not_gas_puzzles', 'gas_puzzles')]
        WHEN 'Pencil Puzzles' THEN ['pencil_puzzles']
        WHEN 'Crossword' THEN ['crossword_puzzles'] END) AS table_name
    FROM moments m JOIN video v USING (video_id)
), shown AS (
    SELECT moment, table_name, puzzle_id, video_date,
           CASE WHEN puzzle_title <> '' THEN puzzle_title
                WHEN source_name <> '' THEN format('{} #{} ({})', puzzle_type, puzzle_id, source_name)
                ELSE format('{} #{}', puzzle_type, puzzle_id) END AS title,
           CASE WHEN table_name = 'gas_puzzles' THEN gas_num END AS number,
           CASE WHEN table_name = 'pencil_puzzles' THEN puzzle_type END AS kind
    FROM placed
), judged AS (
    SELECT table_name, puzzle_id,
           CASE WHEN min(moment) = 'before' THEN 'deleted'
                WHEN max(moment) = 'after' THEN 'inserted'
                WHEN count(DISTINCT (title, number, kind)) = 2 THEN 'updated'
                ELSE 'unchanged' END AS row_action,
           first(title ORDER BY moment) AS puzzle_title, min(video_date) AS video_date,
           first(number ORDER BY moment) AS gas_num, first(kind ORDER BY moment) AS puzzle_type
    FROM shown GROUP BY table_name, puzzle_id
)
SELECT * FROM judged LEFT JOIN (
    SELECT puzzle_id,
           max(joined) FILTER (facet = 'Solver') AS solvers,
           max(joined) FILTER (facet = 'Setter') AS setters,
           max(joined) FILTER (facet = 'Constraints') AS subtypes
    FROM tag_texts GROUP BY ALL
) USING (puzzle_id)
