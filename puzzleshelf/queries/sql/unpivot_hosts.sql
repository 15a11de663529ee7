SELECT video_id, unnest(hosts) AS host FROM accepted WHERE NOT is_extra
