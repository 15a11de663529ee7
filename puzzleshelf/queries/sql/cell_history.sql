WITH openings AS (
    SELECT * FROM edits WHERE edit_kind = 'set' AND column_name IS NOT NULL
    WINDOW w AS (PARTITION BY puzzle_id, column_name ORDER BY edited_at, edit_id)
    QUALIFY row_number() OVER w = 1 OR new_text IS DISTINCT FROM lag(new_text) OVER w
)
SELECT puzzle_id, column_name, (row_number() OVER v)::INT AS version_no, edit_id, new_text,
       edited_at AS valid_from, lead(edited_at) OVER v AS valid_to
FROM openings WINDOW v AS (PARTITION BY puzzle_id, column_name ORDER BY edited_at, edit_id)
