-- Every statement in this folder may use these definitions.
WITH
typed_sheet AS (
    SELECT *,
           coalesce(contains(video_title, '[extra puzzle]'), false) AS is_extra,
           CASE WHEN contains(video_link, 'v=') THEN 'accepted'
                WHEN contains(video_link, '/shorts/') THEN 'short'
                ELSE 'bad_link' END AS route,
           CASE WHEN route = 'accepted'
                THEN regexp_extract(video_link, 'v=([^&]*)', 1) END AS video_id,
           CASE WHEN route = 'accepted' AND is_extra AND contains(video_link, 't=')
                THEN regexp_extract(video_link, 't=([^&]*)', 1) END AS video_offset,
           CASE WHEN serial_no SIMILAR TO '[0-9]{1,18}' THEN serial_no::BIGINT END AS puzzle_id,
           CASE WHEN length_seconds SIMILAR TO '[0-9]{1,18}'
                THEN length_seconds::BIGINT END AS length_read,
           CASE WHEN video_date SIMILAR TO '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}'
                 AND video_date NOT LIKE '%0000'
                THEN try_strptime(video_date, '%d-%b-%Y')::DATE END AS video_day,
           CASE WHEN gas_date SIMILAR TO '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}'
                 AND gas_date NOT LIKE '%0000'
                THEN try_strptime(gas_date, '%d-%b-%Y')::DATE END AS gas_day,
           list_filter([host_1, host_2, host_3], lambda x: x <> '') AS hosts,
           list_filter([setter_1, setter_2, setter_3, setter_4, setter_5],
                       lambda x: x <> '') AS setters,
           list_filter([subtype_1, subtype_2, subtype_3, subtype_4, subtype_5, subtype_6,
                        subtype_7, subtype_8, subtype_9, subtype_10, subtype_11, subtype_12],
                       lambda x: x <> '') AS subtypes
    FROM sheet_rows
),
accepted AS (SELECT * FROM typed_sheet WHERE route = 'accepted'),
loaded AS (
    SELECT * FROM accepted
    WHERE video_title || puzzle_title || video_type || super_category IS NOT NULL
      AND puzzle_id IS NOT NULL
      AND list_unique(subtypes) = len(subtypes) AND list_unique(setters) = len(setters)
      AND (is_extra OR (list_unique(hosts) = len(hosts) AND video_day IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY puzzle_id ORDER BY is_extra, row_no) = 1
        AND (is_extra OR row_number() OVER (PARTITION BY video_id ORDER BY is_extra, row_no) = 1)
),
first_primaries AS (
    SELECT * FROM accepted WHERE NOT is_extra
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY row_no) = 1
),
sheet_puzzles AS (
    SELECT row_no, puzzle_id, puzzle_title, video_type AS puzzle_type, super_category, video_id,
           video_offset, source_name, collection_name, gas_day AS gas_date,
           nullif(gas_num, '') AS gas_num
    FROM accepted
),
fetched_values AS (
    SELECT fetch_id, sheet_id, fetched_at,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.values') END AS member
    FROM sheet_fetches
),
fetched AS (
    SELECT fetch_id, sheet_id, fetched_at,
           CASE WHEN json_type(member) = 'ARRAY'
                 AND list_has_all(['ARRAY'], json_type(member, '$[*]'))
                 AND list_has_all(['VARCHAR'], json_type(member, '$[*][*]'))
                THEN from_json(member, '[["VARCHAR"]]') END AS grid,
           grid[2] AS header,
           grid[3:] AS records,
           list_transform(header, lambda x, i: if(i = 34, 'Constraint Count', x)) AS renamed,
           CASE WHEN grid IS NULL THEN 'unreadable'
                WHEN header IS NULL THEN 'no_header'
                WHEN header[34] IS DISTINCT FROM 'Count' THEN 'count_moved'
                WHEN list_unique(renamed) < len(renamed) THEN 'repeated_name'
                ELSE 'ok' END AS verdict
    FROM fetched_values
),
fetched_records AS (
    SELECT fetch_id, row_no, map(renamed, list_resize(cells, len(renamed))) AS cell
    FROM (SELECT fetch_id, renamed, unnest(records) AS cells,
                 (generate_subscripts(records, 1) + 1)::INT AS row_no
          FROM fetched WHERE verdict = 'ok')
),
listed AS (
    SELECT p.* RENAME (puzzle_title AS stored_title),
           v.video_title, v.video_date, v.length_seconds,
           year(v.video_date)::INT AS video_year,
           CASE WHEN p.puzzle_title <> '' THEN p.puzzle_title
                WHEN p.source_name <> ''
                THEN format('{} #{} ({})', p.puzzle_type, p.puzzle_id, p.source_name)
                ELSE format('{} #{}', p.puzzle_type, p.puzzle_id) END AS puzzle_title,
           v.video_link || coalesce('&t=' || nullif(p.video_offset, ''), '') AS href,
           format('https://img.youtube.com/vi/{}/mqdefault.jpg', v.video_id) AS img_src,
           (TIME '00:00:00' + to_seconds(v.length_seconds % 86400))::VARCHAR AS video_length,
           ceil(v.length_seconds / 60)::BIGINT AS video_minutes
    FROM puzzle p JOIN video v ON p.video_id = v.video_id
    WHERE p.super_category IN ('Sudoku', 'Crossword', 'Pencil Puzzles')
),
sudoku AS (SELECT * FROM listed WHERE super_category = 'Sudoku'),
membership AS (
    SELECT 'sudoku_puzzles' AS table_name, puzzle_id FROM sudoku
    UNION ALL SELECT if(gas_date IS NULL, 'not_gas_puzzles', 'gas_puzzles'), puzzle_id FROM sudoku
    UNION ALL SELECT 'pencil_puzzles', puzzle_id FROM listed WHERE super_category = 'Pencil Puzzles'
    UNION ALL SELECT 'crossword_puzzles', puzzle_id FROM listed WHERE super_category = 'Crossword'
),
hosted AS (SELECT DISTINCT * FROM video_host),
constrained AS (SELECT DISTINCT * FROM puzzle_subtype),
stored_tags AS (
    SELECT puzzle_id, 'Solver' AS facet, host AS facet_value
    FROM puzzle JOIN video_host USING (video_id)
    UNION ALL SELECT puzzle_id, 'Setter', setter FROM puzzle_setter
    UNION ALL SELECT puzzle_id, 'Constraints', subtype FROM puzzle_subtype
    UNION ALL SELECT puzzle_id, 'Type', puzzle_type FROM puzzle
    WHERE super_category = 'Pencil Puzzles'
),
tags AS (SELECT DISTINCT * FROM stored_tags),
tag_texts AS (
    SELECT puzzle_id, facet, string_agg(facet_value, ', ' ORDER BY facet_value) AS joined
    FROM stored_tags GROUP BY ALL
),
wide AS (
    SELECT * FROM listed LEFT JOIN (
        SELECT puzzle_id,
               max(joined) FILTER (facet = 'Solver') AS solvers,
               max(joined) FILTER (facet = 'Setter') AS setters,
               max(joined) FILTER (facet = 'Constraints') AS subtypes
        FROM tag_texts GROUP BY ALL
    ) USING (puzzle_id)
),
requests AS (SELECT DISTINCT * FROM browse_requests),
clicks AS (
    SELECT DISTINCT request_id, s.facet, s.choice AS facet_value
    FROM (SELECT request_id, unnest(selections) AS s FROM requests)
),
request_matches AS (
    SELECT request_id, puzzle_id FROM requests JOIN membership USING (table_name)
    WHERE request_id NOT IN (SELECT request_id FROM clicks)
    UNION ALL
    SELECT request_id, puzzle_id
    FROM requests
    JOIN (SELECT *, count(*) OVER (PARTITION BY request_id) AS n_clicks FROM clicks)
        USING (request_id)
    JOIN (SELECT * FROM membership JOIN tags USING (puzzle_id))
        USING (table_name, facet, facet_value)
    GROUP BY request_id, puzzle_id, n_clicks HAVING count(*) = n_clicks
),
decoded_cells AS (
    SELECT *,
           CASE WHEN regexp_replace(
                         regexp_replace(cell_text,
                             '"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"', '""', 'g'),
                         '[ \t\r\n]', '', 'g') SIMILAR TO '\[(""(,"")*)?\]'
                 AND json_valid(cell_text)
                THEN from_json(cell_text, '["VARCHAR"]') END AS elements
    FROM display_cells
),
edits AS (SELECT DISTINCT * FROM cell_edits),
deleted_puzzles AS (
    SELECT puzzle_id FROM edits WHERE edit_kind IN ('set', 'delete')
    GROUP BY puzzle_id HAVING last(edit_kind ORDER BY edited_at, edit_id) = 'delete'
),
latest_cells AS (
    SELECT puzzle_id, column_name,
           last(coalesce(new_text, '') ORDER BY edited_at, edit_id) AS new_text
    FROM edits WHERE edit_kind = 'set' AND column_name IS NOT NULL GROUP BY puzzle_id, column_name
)
