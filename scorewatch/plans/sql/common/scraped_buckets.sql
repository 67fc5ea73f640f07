buckets AS (
    SELECT window_start, try_cast(regexp_extract(label_text, '(?:^|,)le="(\+Inf|[-+.0-9eE]+)"', 1) AS DOUBLE) AS le,
        sum(grown) AS count
    FROM growth WHERE metric = 'model_prediction_latency_seconds_bucket' AND le IS NOT NULL GROUP BY ALL
)
