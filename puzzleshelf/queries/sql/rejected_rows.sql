WITH faults AS (
    SELECT *, CASE
        WHEN route <> 'accepted' THEN route
        WHEN video_title || puzzle_title || video_type || super_category IS NULL THEN 'missing_cell'
        WHEN puzzle_id IS NULL THEN 'bad_serial'
        WHEN video_day IS NULL AND NOT is_extra THEN 'bad_date'
        WHEN list_unique(subtypes) < len(subtypes) THEN 'repeated_subtype'
        WHEN list_unique(setters) < len(setters) THEN 'repeated_setter'
        WHEN list_unique(hosts) < len(hosts) AND NOT is_extra THEN 'repeated_host' END AS fault
    FROM typed_sheet
)
SELECT row_no, serial_no, video_link, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN row_number() OVER (PARTITION BY fault, puzzle_id ORDER BY is_extra, row_no) > 1
    THEN 'repeated_serial'
    WHEN row_number() OVER (PARTITION BY fault, video_id ORDER BY is_extra, row_no) > 1
     AND NOT is_extra THEN 'repeated_video' END AS reason
FROM faults QUALIFY reason IS NOT NULL
