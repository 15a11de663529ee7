WITH winners AS (
    SELECT puzzle_id, arg_max(subtypes, row_no) AS subtypes FROM accepted
    WHERE puzzle_id IS NOT NULL GROUP BY puzzle_id
), offered AS (
    SELECT DISTINCT puzzle_id, unnest(subtypes) AS subtype, true AS is_offered FROM winners
)
SELECT puzzle_id, subtype,
       CASE WHEN is_stored AND is_offered THEN 'unchanged' WHEN is_offered THEN 'inserted'
            WHEN puzzle_id IN (SELECT puzzle_id FROM winners) THEN 'deleted'
            ELSE 'kept' END AS merge_action
FROM (SELECT *, true AS is_stored FROM constrained) FULL JOIN offered USING (puzzle_id, subtype)
