SELECT puzzle_id, unnest(subtypes) AS subtype FROM accepted
