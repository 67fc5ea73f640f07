-- with: feature_names, feature_cells, capture_cells, daily_captures, drift_statistics, drift_tests
SELECT grp AS capture_date, feature, current_samples AS capture_count, current_count,
    if(analysed, test_name, NULL) AS test_name, if(analysed, drift_value, NULL) AS drift_value,
    if(analysed, drifted, NULL) AS drifted
FROM drift_tests JOIN verdicts USING (grp)
