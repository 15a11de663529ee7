SELECT video_id, 'added' AS change_kind, NULL::VARCHAR AS changed_columns
FROM first_primaries ANTI JOIN video USING (video_id)
UNION ALL SELECT video_id, 'dropped', NULL FROM video ANTI JOIN first_primaries USING (video_id)
UNION ALL
SELECT video_id, 'changed', concat_ws(',',
    if(s.video_title IS DISTINCT FROM v.video_title, 'video_title', NULL),
    if(s.video_type IS DISTINCT FROM v.video_type, 'video_type', NULL),
    if(s.super_category IS DISTINCT FROM v.super_category, 'super_category', NULL),
    if(s.video_day IS DISTINCT FROM v.video_date, 'video_date', NULL),
    if(s.length_read IS DISTINCT FROM v.length_seconds, 'length_seconds', NULL),
    if(s.video_link IS DISTINCT FROM v.video_link, 'video_link', NULL)) AS differences
FROM first_primaries s JOIN video v USING (video_id) WHERE differences <> ''
