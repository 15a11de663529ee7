SELECT cell_id, if(len(elements) = 0, '', array_to_string(elements, ', ')) AS list_text,
       coalesce(list_text, cell_text) AS shown_text
FROM decoded_cells
