calls AS (
    SELECT DISTINCT *, http_method = 'POST' AND endpoint = '/predict' AS to_predict, to_predict AND status = 200 AS predicted,
        CASE WHEN to_predict AND status = 400 THEN 'bad_input' WHEN to_predict AND status = 500 THEN 'inference_error'
            WHEN to_predict AND status = 503 THEN 'model_not_loaded'
            WHEN http_method = 'POST' AND endpoint = '/model/reload' AND status = 500 THEN 'model_load_error'
        END AS error_type,
        time_bucket(INTERVAL 5 MINUTES, called_at) AS five_minutes
    FROM api_calls
)
