WITH incoming AS (
    SELECT * EXCLUDE (row_no) FROM sheet_puzzles
    WHERE puzzle_id IS NOT NULL AND puzzle_title || puzzle_type || super_category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY puzzle_id ORDER BY row_no DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM puzzle ANTI JOIN incoming USING (puzzle_id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN puzzle USING (puzzle_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM puzzle)
UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM puzzle)
SEMI JOIN puzzle USING (puzzle_id)
