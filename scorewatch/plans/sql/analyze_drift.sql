-- with: feature_names, feature_cells, capture_cells, newest_captures, drift_statistics, drift_tests
SELECT CASE WHEN reference_samples = 0 THEN 'no_reference' WHEN analysed THEN 'success' ELSE 'too_few_samples' END AS status,
    reference_samples, current_samples, if(analysed, total_features, NULL) AS total_features,
    if(analysed, drifted_count, NULL) AS drifted_count, if(analysed, drift_score, NULL) AS drift_score,
    if(analysed, drift_score >= 0.5, NULL) AS drift_detected, if(analysed, drifted_features, NULL) AS drifted_features
FROM verdicts
