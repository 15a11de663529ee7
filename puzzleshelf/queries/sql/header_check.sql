SELECT fetch_id, verdict, len(header)::INT AS n_columns, header[34] AS cell_33, repeated_name
FROM fetched LEFT JOIN (
    SELECT fetch_id, min(name) AS repeated_name
    FROM (SELECT fetch_id, name
          FROM (SELECT fetch_id, unnest(renamed) AS name FROM fetched
                WHERE verdict = 'repeated_name')
          GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
) USING (fetch_id)
