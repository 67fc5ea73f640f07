upload_bodies AS (
    SELECT upload_id, received_at, endpoint, if(json_valid(body), body, NULL)::JSON AS document,
        if(json_type(document, '$.data') = 'ARRAY', json_extract(document, '$.data[*]'), NULL) AS items,
        if(len([r FOR r IN items IF coalesce(json_type(r), 'NULL') != 'OBJECT']) = 0, items, NULL) AS records
    FROM monitor_uploads
)
