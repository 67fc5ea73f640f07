SELECT capture_id, received_at, (row_number() OVER (ORDER BY received_at DESC, capture_id DESC))::INT AS recency,
    cardinality(features)::INT AS key_count, if(isfinite(propensity_score), propensity_score, NULL) AS propensity_score,
    model_version
FROM captures QUALIFY recency <= 20000
