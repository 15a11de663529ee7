SELECT facet, facet_value, row_number() OVER (w ORDER BY count(*) DESC, facet_value)::INT AS place,
       count(*) AS n_rows,
       facet || ':' || facet_value IN ('Type:Mosswalk', 'Solver:Velmira') AS is_selected,
       if(facet_value = '', '-', facet_value) AS label, format('{:,}', count(*)) AS count_text,
       if(count(*) OVER w > 1200, '>1200', (count(*) OVER w)::VARCHAR) AS total_text
FROM listed JOIN hosted USING (video_id) JOIN tags USING (puzzle_id)
WHERE super_category = 'Pencil Puzzles' AND puzzle_type = 'Mosswalk' AND host = 'Velmira'
GROUP BY facet, facet_value
WINDOW w AS (PARTITION BY facet)
QUALIFY place <= 5 OR (is_selected AND place <= 1200)
