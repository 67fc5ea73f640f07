-- with: feature_names, feature_cells, capture_cells, all_captures, drift_statistics, drift_tests
SELECT metric, feature_name, gauge_value
FROM (
    SELECT 'monitor_drifted_features' AS metric, '' AS feature_name, drifted_count::DOUBLE AS gauge_value FROM verdicts
    UNION ALL SELECT 'monitor_drift_score', '', drift_score FROM verdicts
    UNION ALL SELECT 'monitor_drift_detected', '', (drift_score >= 0.5)::INT FROM verdicts
    UNION ALL SELECT 'monitor_feature_drift', feature, drifted::INT FROM drift_tests WHERE drifted IS NOT NULL
    UNION ALL SELECT 'monitor_missing_ratio', feature, 1 - current_count / current_samples FROM drift_tests, verdicts
), verdicts
WHERE analysed
