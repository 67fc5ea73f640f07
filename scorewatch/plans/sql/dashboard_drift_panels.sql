-- with: growth
SELECT instance_name, hour_start,
    CASE first(sample_value ORDER BY scraped_at DESC, sample_value DESC) FILTER (metric = 'monitor_drift_detected')
        WHEN 0 THEN 'NO DRIFT' WHEN 1 THEN 'DRIFT DETECTED' END AS drift_status,
    first(sample_value ORDER BY scraped_at DESC, sample_value DESC) FILTER (metric = 'monitor_drift_score') AS drift_score,
    ['green', 'yellow', 'red'][1 + (drift_score >= 0.1)::INT + (drift_score >= 0.3)::INT] AS score_color,
    first(sample_value ORDER BY scraped_at DESC, sample_value DESC) FILTER (metric = 'monitor_drifted_features') AS drifted_count,
    ['green', 'yellow', 'red'][1 + (drifted_count >= 3)::INT + (drifted_count >= 8)::INT] AS count_color,
    list_sort(list_distinct(list(
        if(metric = 'monitor_feature_drift' AND is_last AND sample_value = 1,
            regexp_extract_all(label_text, '(?:^|,)feature_name="([^"]*)"', 1)[1], NULL)
    ))) AS drifted_features,
    sum(grown * (metric = 'monitor_analyses_total')::INT) AS analyses
FROM (
    SELECT *, time_bucket(INTERVAL 1 HOUR, scraped_at) AS hour_start,
        scraped_at = max(scraped_at) OVER (PARTITION BY metric, instance_name, label_text, hour_start) AS is_last
    FROM growth WHERE starts_with(metric, 'monitor_')
)
GROUP BY instance_name, hour_start
