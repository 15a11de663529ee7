SELECT route, is_extra, count(*) AS n_rows,
       sum(if(route = 'accepted', len(subtypes), 0))::BIGINT AS n_subtypes,
       sum(if(route = 'accepted', len(setters), 0))::BIGINT AS n_setters,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM typed_sheet GROUP BY route, is_extra
