SELECT * FROM (
    SELECT row_no, 'serial_no' AS column_name, serial_no AS cell_text
    FROM accepted WHERE puzzle_id IS NULL
    UNION ALL SELECT row_no, 'gas_date', gas_date FROM accepted WHERE gas_day IS NULL
    UNION ALL SELECT row_no, 'video_date', video_date
    FROM accepted WHERE video_day IS NULL AND NOT is_extra
    UNION ALL SELECT row_no, 'length_seconds', length_seconds
    FROM accepted WHERE length_read IS NULL AND NOT is_extra
) WHERE cell_text <> ''
