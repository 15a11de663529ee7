WITH cells AS (
    UNPIVOT (SELECT puzzle_type, super_category, gas_date::VARCHAR AS gas_date, gas_num,
                    puzzle_title, video_date::VARCHAR AS video_date,
                    video_minutes::VARCHAR AS video_minutes
             FROM listed)
    ON COLUMNS(*) INTO NAME facet VALUE facet_value
)
SELECT facet, facet_value,
       if(facet_value = '', '-', facet_value)
           || if(facet = 'video_minutes', ' minute', '') AS label,
       count(*) AS n_rows,
       row_number() OVER (
           PARTITION BY facet
           ORDER BY count(*) DESC, if(facet = 'video_minutes', facet_value::BIGINT, 0), facet_value
       )::INT AS place,
       count(*) OVER (PARTITION BY facet) > 25 AS is_truncated
FROM cells GROUP BY facet, facet_value QUALIFY place <= 25
