WITH videos AS (
    SELECT 'old' AS side, * FROM video
    UNION ALL
    SELECT 'new', video_id, video_title, video_type, super_category, video_day, length_read,
           video_link
    FROM loaded WHERE NOT is_extra
), puzzles AS (
    SELECT 'old' AS side, * FROM puzzle
    UNION ALL SELECT 'new', * EXCLUDE (row_no) FROM sheet_puzzles SEMI JOIN loaded USING (row_no)
), slots AS (
    SELECT 'old' AS side, 'video_host' AS table_name, video_id AS record_id, host AS slot_value,
           NULL::VARCHAR AS aka
    FROM video_host
    UNION SELECT 'old', 'puzzle_subtype', puzzle_id::VARCHAR, subtype, NULL FROM puzzle_subtype
    UNION SELECT 'old', 'puzzle_setter', puzzle_id::VARCHAR, setter, aka FROM puzzle_setter
    UNION SELECT 'new', 'video_host', video_id, unnest(hosts), NULL FROM loaded WHERE NOT is_extra
    UNION SELECT 'new', 'puzzle_subtype', puzzle_id::VARCHAR, unnest(subtypes), NULL FROM loaded
    UNION FROM (
        SELECT 'new', 'puzzle_setter', puzzle_id::VARCHAR,
               unnest([setter_1, setter_2, setter_3, setter_4, setter_5]) AS setter,
               unnest([aka_1, aka_2, aka_3, aka_4, aka_5])
        FROM loaded
    ) WHERE setter <> ''
), lists AS (
    SELECT side, table_name, record_id, to_json(list(slot_value ORDER BY slot_value)) AS items
    FROM slots GROUP BY ALL
), shown AS (
    SELECT side, puzzle_id::VARCHAR AS id,
           unnest(CASE p.super_category
               WHEN 'Sudoku'
               THEN ['sudoku_puzzles', if(gas_date IS NULL, 'not_gas_puzzles', 'gas_puzzles')]
               WHEN 'Pencil Puzzles' THEN ['pencil_puzzles']
               WHEN 'Crossword' THEN ['crossword_puzzles'] END) AS category_table,
           coalesce(nullif(puzzle_title, ''), puzzle_type || ' #' || puzzle_id
                    || coalesce(' (' || nullif(source_name, '') || ')', '')) AS puzzle_title,
           video_date, gas_date, gas_num, puzzle_type, video_title AS caption,
           (SELECT items FROM lists l WHERE l.side = p.side AND table_name = 'video_host'
                AND record_id = video_id) AS solvers,
           (SELECT items FROM lists l WHERE l.side = p.side AND table_name = 'puzzle_setter'
                AND record_id = puzzle_id::VARCHAR) AS setters,
           (SELECT items FROM lists l WHERE l.side = p.side AND table_name = 'puzzle_subtype'
                AND record_id = puzzle_id::VARCHAR) AS subtypes,
           -- These two differ exactly where the texts made from them do.
           video_id AS img_src, length_seconds % 86400 AS video_length,
           video_link || coalesce('&t=' || nullif(video_offset, ''), '') AS href,
           ceil(length_seconds / 60) AS video_minutes
    FROM puzzles p JOIN videos v USING (side, video_id)
), cells AS (
    SELECT side, table_name, record_id, slot_value, 'aka' AS name, aka AS cell FROM slots
    UNION ALL
    SELECT side, 'video', video_id, '', name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM videos)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (side, video_id))))
    UNION ALL
    SELECT side, 'puzzle', puzzle_id, '', name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM puzzles)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (side, puzzle_id))))
    UNION ALL
    SELECT side, category_table, id, '', name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shown)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (side, category_table, id))))
    WHERE (name NOT IN ('gas_date', 'gas_num') OR category_table = 'gas_puzzles')
      AND (name <> 'puzzle_type' OR category_table = 'pencil_puzzles')
), differences AS (
    SELECT table_name, record_id, slot_value, name,
           CASE WHEN count(*) = 2 THEN 'changed'
                WHEN min(side) = 'new' THEN 'added' ELSE 'dropped' END AS change_kind
    FROM cells GROUP BY table_name, record_id, slot_value, name
    HAVING count(*) = 1 OR count(DISTINCT [cell]) = 2
)
SELECT table_name, record_id, slot_value, change_kind,
       string_agg(name, ',' ORDER BY name) FILTER (change_kind = 'changed') AS changed_columns
FROM differences GROUP BY table_name, record_id, slot_value, change_kind
