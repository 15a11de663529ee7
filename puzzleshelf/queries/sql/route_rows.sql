SELECT row_no, is_extra, route, video_id, video_offset FROM typed_sheet
