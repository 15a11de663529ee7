SELECT * FROM (
    SELECT e.row_no,
           unnest(['video_date', 'length_seconds', 'host_1', 'host_2', 'host_3']) AS column_name,
           video_id, p.row_no AS primary_row_no,
           unnest([e.video_date, e.length_seconds, e.host_1, e.host_2, e.host_3]) AS extra_text,
           unnest([p.video_date, p.length_seconds, p.host_1, p.host_2, p.host_3]) AS primary_text
    FROM accepted e JOIN first_primaries p USING (video_id) WHERE e.is_extra
) WHERE extra_text <> '' AND extra_text IS DISTINCT FROM primary_text
