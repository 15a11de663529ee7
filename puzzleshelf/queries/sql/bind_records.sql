SELECT fetch_id, row_no, cell['Count'] AS puzzle_count, cell['Video Title'] AS video_title,
       cell['Link YT'] AS video_link, cell['Date'] AS video_date, cell['Host 1'] AS host_1,
       cell['2'] AS subtype_2, cell['Constraint Count'] AS subtype_count,
       cell['Setter 1'] AS setter_1, cell['Source'] AS source_name, cell['Sr. No.'] AS serial_no
FROM fetched_records
