WITH pauses AS (
    SELECT *, epoch_us(edited_at) - lag(epoch_us(edited_at))
                  OVER (PARTITION BY editor_id ORDER BY edited_at, edit_id) AS pause
    FROM edits WHERE editor_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6)
                  OVER (PARTITION BY editor_id ORDER BY edited_at, edit_id) AS session_no
    FROM pauses
)
SELECT editor_id, min(edited_at) AS first_edit_at, max(edited_at) AS last_edit_at,
       count(*) AS n_edits, count(DISTINCT puzzle_id) AS n_puzzles
FROM numbered GROUP BY editor_id, session_no
