WITH edited AS (
    SELECT puzzle_id, map(list(column_name), list(new_text)) AS cell FROM latest_cells GROUP BY ALL
), patched AS (
    SELECT puzzle_id, coalesce(cell['puzzle_title'], puzzle_title) AS puzzle_title,
           coalesce(cell['puzzle_type'], puzzle_type) AS puzzle_type,
           coalesce(cell['super_category'], super_category) AS super_category,
           coalesce(cell['source_name'], source_name) AS source_name,
           coalesce(cell['collection_name'], collection_name) AS collection_name,
           if(cell['gas_num'] IS NULL, gas_num, nullif(cell['gas_num'], '')) AS gas_num
    FROM puzzle LEFT JOIN edited USING (puzzle_id) ANTI JOIN deleted_puzzles USING (puzzle_id)
)
SELECT n.*, (n.puzzle_title <> o.puzzle_title)::INT + (n.puzzle_type <> o.puzzle_type)::INT
          + (n.super_category <> o.super_category)::INT
          + (n.source_name IS DISTINCT FROM o.source_name)::INT
          + (n.collection_name IS DISTINCT FROM o.collection_name)::INT
          + (n.gas_num IS DISTINCT FROM o.gas_num)::INT AS n_changed
FROM patched n JOIN puzzle o ON n.puzzle_id = o.puzzle_id
