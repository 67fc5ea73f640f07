-- with: feature_names, feature_cells, capture_cells
SELECT origin, feature, count(x) AS value_count, any_value(total) - count(x) AS missing_count,
    count(DISTINCT x) AS distinct_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM feature_names CROSS JOIN (
    SELECT 'reference' AS origin, count(*) AS total FROM card_features WHERE split_name = 'valid'
    UNION ALL SELECT 'current', count(*) FROM captures
)
LEFT JOIN (
    SELECT 'reference' AS origin, feature, x FROM feature_cells WHERE split_name = 'valid'
    UNION ALL SELECT 'current', feature, x FROM capture_cells
) USING (origin, feature)
GROUP BY origin, feature
