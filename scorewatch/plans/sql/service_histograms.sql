-- with: calls
SELECT metric, labels, (i - 1)::INT AS bucket_no, bounds[i] AS upper_bound,
    count(*) FILTER (coalesce(x <= bounds[i], true)) AS cum_count, count(*) AS value_count, sum(x) AS value_sum
FROM (
    SELECT 'api_request_latency_seconds' AS metric, http_method || '|' || endpoint AS labels, latency_seconds AS x,
        [0.01, 0.05, 0.1, 0.5, 1, 2, 5, 10]::DOUBLE[] AS bounds
    FROM calls
    UNION ALL
    SELECT 'model_prediction_latency_seconds', model_name, prediction_seconds, [0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1]
    FROM calls WHERE predicted
    UNION ALL
    SELECT 'model_propensity_score', model_name, propensity_score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]
    FROM calls WHERE predicted
), range(1, 13) AS r(i)
WHERE isfinite(x) AND i <= len(bounds) + 1
GROUP BY ALL
