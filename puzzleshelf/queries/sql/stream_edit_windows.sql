SELECT to_timestamp(floor(epoch(edited_at) / 3600) * 3600) AS hour_start, count(*) AS n_edits,
       count(*) FILTER (edit_kind = 'delete') AS n_deletes, count(DISTINCT puzzle_id) AS n_puzzles,
       count(*) FILTER (epoch_us(synced_at) - epoch_us(edited_at) > 3600e6) AS n_late
FROM edits GROUP BY ALL
