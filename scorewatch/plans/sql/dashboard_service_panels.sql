-- with: growth, scraped_buckets, bucket_quantiles
SELECT window_start, requests, ['green', 'yellow', 'red'][1 + (requests >= 100)::INT + (requests >= 1000)::INT] AS requests_color,
    coalesce(p95, 0) AS latency_p95,
    ['green', 'yellow', 'red'][1 + (latency_p95 >= 0.5)::INT + (latency_p95 >= 1)::INT] AS latency_color,
    e / (e + p + 0.0001) AS error_rate,
    ['green', 'yellow', 'red'][1 + (error_rate >= 0.01)::INT + (error_rate >= 0.05)::INT] AS error_color, model_version
FROM (
    SELECT window_start, sum(grown * (metric = 'api_requests_total')::INT) AS requests,
        sum(grown * (metric = 'model_prediction_errors_total')::INT) / 300 AS e,
        sum(grown * (metric = 'model_predictions_total')::INT) / 300 AS p,
        max(sample_value) FILTER (metric = 'model_version_info' AND is_last) AS model_version
    FROM (
        SELECT *, scraped_at = max(scraped_at) OVER (PARTITION BY metric, instance_name, label_text, window_start) AS is_last
        FROM growth WHERE regexp_matches(metric, '^(api|model)_')
    )
    GROUP BY window_start
) LEFT JOIN bucket_quantiles USING (window_start)
