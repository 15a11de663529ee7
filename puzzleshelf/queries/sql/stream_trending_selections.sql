SELECT start_date, facet, facet_value AS choice, count(*) AS n_requests,
       row_number() OVER (PARTITION BY start_date, facet
                          ORDER BY count(*) DESC, facet_value)::INT AS place
FROM (SELECT request_id,
             make_timestamp(epoch_us(requested_at))::DATE - unnest(range(7))::INT AS start_date
      FROM requests)
JOIN clicks USING (request_id)
WHERE facet IS NOT NULL AND facet_value IS NOT NULL
GROUP BY start_date, facet, facet_value QUALIFY place <= 10
