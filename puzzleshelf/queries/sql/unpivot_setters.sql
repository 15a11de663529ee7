SELECT * FROM (
    SELECT puzzle_id,
           unnest([setter_1, setter_2, setter_3, setter_4, setter_5]) AS setter,
           unnest([aka_1, aka_2, aka_3, aka_4, aka_5]) AS aka
    FROM accepted
) WHERE setter <> ''
