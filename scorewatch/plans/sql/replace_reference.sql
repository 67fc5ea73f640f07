-- with: upload_bodies
SELECT upload_id, received_at,
    CASE WHEN records IS NULL THEN 'invalid' WHEN len(records) = 0 THEN 'empty'
        WHEN row_number() OVER (PARTITION BY len(records) > 0 ORDER BY received_at DESC, upload_id DESC) = 1 THEN 'current'
        ELSE 'superseded' END AS status,
    nullif(len(records), 0) AS samples,
    if(len(records) > 0 AND json_type(document, '$.description') = 'VARCHAR', nullif(document ->> 'description', ''), NULL) AS description,
    CASE WHEN len(records) > 0 THEN
        if(list_distinct(json_type(document, '$.feature_names[*]')) = ['VARCHAR'],
            json_extract_string(document, '$.feature_names[*]'),
            list_sort(list_distinct(flatten([json_keys(record) FOR record IN records]))))
    END AS features
FROM upload_bodies WHERE endpoint = '/reference'
