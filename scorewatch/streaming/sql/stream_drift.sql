-- with: feature_names, feature_cells, capture_cells, newest_captures, drift_statistics, drift_tests
SELECT feature, reference_count, current_count, test_name, drift_value, drifted, drift_score
FROM drift_tests JOIN verdicts USING (grp) WHERE analysed
