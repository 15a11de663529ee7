SELECT row_no, video_id, video_title, video_type, super_category, video_day AS video_date,
       length_read AS length_seconds, video_link
FROM accepted WHERE NOT is_extra
