-- with: feature_names, feature_cells, capture_cells, all_captures, drift_statistics, drift_tests
SELECT * EXCLUDE (grp, position) FROM drift_tests
