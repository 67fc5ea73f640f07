-- with: upload_bodies
WITH newest AS (
    SELECT *, list_sort(list_distinct(flatten([json_keys(record) FOR record IN records]))) AS column_names
    FROM upload_bodies WHERE endpoint = '/reference' AND len(records) > 0
    ORDER BY received_at DESC, upload_id DESC LIMIT 1
)
SELECT upload_id IS NOT NULL AS loaded, upload_id, received_at AS uploaded_at, len(records) AS samples, column_names,
    if(json_type(document, '$.description') = 'VARCHAR', nullif(document ->> 'description', ''), NULL) AS description,
    if(list_distinct(json_type(document, '$.feature_names[*]')) = ['VARCHAR'],
        json_extract_string(document, '$.feature_names[*]'), column_names) AS features
FROM (SELECT 1) LEFT JOIN newest ON true
