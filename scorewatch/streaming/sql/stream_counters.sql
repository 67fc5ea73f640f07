-- with: calls
SELECT model_name, coalesce(model_version, 'unknown') AS model_version, count(*) AS requests,
    count(*) FILTER (predicted) AS predictions, count(*) FILTER (status = 400) AS bad_input,
    count(*) FILTER (status = 500) AS inference_error, count(*) FILTER (status = 503) AS model_not_loaded,
    avg(propensity_score) FILTER (predicted AND isfinite(propensity_score)) AS mean_score, max(called_at) AS last_called_at
FROM calls WHERE to_predict
GROUP BY 1, 2
