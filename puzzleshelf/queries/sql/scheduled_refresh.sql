SELECT sheet_id, count(*) AS n_fetches, count(*) FILTER (verdict <> 'ok') AS n_failed,
       last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (verdict = 'ok') AS live_fetch_id,
       last(len(records) ORDER BY fetched_at, fetch_id) FILTER (verdict = 'ok') AS n_records,
       last(verdict ORDER BY fetched_at, fetch_id) <> 'ok' AS is_stale
FROM fetched GROUP BY sheet_id
