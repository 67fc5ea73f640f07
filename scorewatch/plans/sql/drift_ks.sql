-- with: feature_names, feature_cells, capture_cells, all_captures, drift_statistics
SELECT feature, reference_count, current_count, ks AS statistic, p_ks AS p_value, p_ks < 0.05 AS drifted
FROM drift_statistics WHERE NOT is_binary
