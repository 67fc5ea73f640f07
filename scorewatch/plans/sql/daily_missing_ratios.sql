-- with: feature_names
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS capture_date, feature, count(*) AS capture_count,
    count(*) FILTER (isfinite(features[feature]) IS NOT TRUE) AS missing_count,
    missing_count / capture_count AS missing_ratio, missing_ratio <= 0.10 AS passed
FROM captures, feature_names
GROUP BY capture_date, feature
