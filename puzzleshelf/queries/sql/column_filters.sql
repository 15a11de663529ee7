WITH filters AS (
    SELECT *, if(op IN ('in', 'not_in'), string_split(operand, ','), [operand]) AS typed,
           CASE WHEN column_name IN ('puzzle_id', 'length_seconds') THEN 'number'
                WHEN column_name IN ('video_date', 'gas_date') THEN 'date'
                ELSE 'text' END AS kind
    FROM (SELECT DISTINCT * FROM saved_filters)
), operands AS (
    -- Values of every kind become a pair of a number and a text, which compare alike.
    SELECT *, list_transform(typed, lambda x: CASE
        WHEN kind = 'text' AND x IS NOT NULL THEN {'n': 0::BIGINT, 't': x}
        WHEN kind = 'date' AND try_cast(x AS DATE)::VARCHAR = x THEN {'n': 0::BIGINT, 't': x}
        WHEN kind = 'number' AND x SIMILAR TO '[+-]?[0-9]{1,18}'
        THEN {'n': x::BIGINT, 't': ''} END) AS given
    FROM filters
), cells AS (
    SELECT id, column_name, cell
    FROM (SELECT puzzle_id AS id, puzzle_id::VARCHAR AS puzzle_id, stored_title AS puzzle_title,
                 puzzle_type, super_category, video_id, video_offset, source_name, collection_name,
                 gas_date::VARCHAR AS gas_date, gas_num, video_date::VARCHAR AS video_date,
                 length_seconds::VARCHAR AS length_seconds
          FROM listed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), compared AS (
    SELECT *, CASE WHEN kind = 'number' THEN {'n': try_cast(cell AS BIGINT), 't': ''}
                   ELSE {'n': 0::BIGINT, 't': cell} END AS own,
           translate(cell, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           translate(operand, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sought
    FROM operands JOIN cells USING (column_name)
), passes AS (
    SELECT set_id, id FROM compared WHERE CASE
        WHEN op = 'is_null' THEN cell IS NULL
        WHEN op = 'not_null' THEN cell IS NOT NULL
        WHEN op = 'is_blank' THEN coalesce(cell, '') = ''
        WHEN op = 'not_blank' THEN cell <> ''
        WHEN cell IS NULL OR operand IS NULL OR list_count(given) < len(given) THEN false
        WHEN op IN ('eq', 'in') OR (op = 'on_date' AND kind = 'date') THEN list_contains(given, own)
        WHEN op IN ('ne', 'not_in') THEN NOT list_contains(given, own)
        WHEN op = 'gt' THEN own > given[1]
        WHEN op = 'gte' THEN own >= given[1]
        WHEN op = 'lt' THEN own < given[1]
        WHEN op = 'lte' THEN own <= given[1]
        WHEN kind <> 'text' THEN false
        WHEN op = 'contains' THEN contains(folded, sought)
        WHEN op = 'not_contains' THEN NOT contains(folded, sought)
        WHEN op = 'starts_with' THEN starts_with(folded, sought)
        WHEN op = 'ends_with' THEN ends_with(folded, sought)
        WHEN op = 'like' THEN folded LIKE sought
        WHEN op = 'not_like' THEN folded NOT LIKE sought
        WHEN op = 'matches' THEN try(regexp_matches(cell, operand)) END
    UNION ALL
    SELECT set_id, l.puzzle_id FROM filters f, listed l
    WHERE column_name IN ('host', 'setter', 'subtype') AND operand IS NOT NULL
      AND op = if(EXISTS (
          SELECT 1 FROM tags t
          WHERE t.puzzle_id = l.puzzle_id AND t.facet_value = f.operand AND t.facet =
              CASE f.column_name WHEN 'host' THEN 'Solver' WHEN 'setter' THEN 'Setter'
                                 ELSE 'Constraints' END
      ), 'array_has', 'array_lacks')
), needed AS (SELECT set_id, count(*) AS n FROM filters GROUP BY ALL)
SELECT set_id, count(id) AS n_rows, max(id) AS newest_id
FROM needed LEFT JOIN (SELECT set_id, id, count(*) AS n FROM passes GROUP BY ALL) USING (set_id, n)
GROUP BY set_id
