SELECT row_no, is_extra, row_number() OVER (ORDER BY is_extra, row_no) AS load_place
FROM typed_sheet
