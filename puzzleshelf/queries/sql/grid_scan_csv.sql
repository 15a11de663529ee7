WITH files AS (
    SELECT file_id, regexp_replace(csv_text, '^\x{FEFF}', '') AS body,
           body || if(ends_with(body, chr(10)), '', chr(10)) AS ended,
           regexp_extract_all(ended, '("([^"]|"")*"|[^",\r\n]*)(,|\r?\n)') AS pieces
    FROM sheet_downloads
), pieces AS (
    SELECT file_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
    FROM files WHERE body <> '' AND array_to_string(pieces, '') = ended
), decoded AS (
    SELECT file_id, piece_no, regexp_replace(piece, '(,|\r?\n)$', '') AS raw,
           if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS cell,
           count(*) FILTER (ends_with(piece, chr(10))) OVER (
               PARTITION BY file_id ORDER BY piece_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::INT AS row_no
    FROM pieces
)
SELECT file_id, row_no, count(*)::INT AS n_cells, string_agg(cell, '|' ORDER BY piece_no) AS cells
FROM decoded GROUP BY ALL
