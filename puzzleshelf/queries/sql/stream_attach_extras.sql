SELECT e.row_no, video_id, e.serial_no, p.row_no AS primary_row_no, p.video_title, p.video_date
FROM accepted e LEFT JOIN first_primaries p USING (video_id) WHERE e.is_extra
