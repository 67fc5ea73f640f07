-- with: feature_names, feature_cells, capture_cells, all_captures, drift_statistics
SELECT feature, reference_count, current_count, area AS distance, if(tested, reference_std, NULL) AS reference_std,
    normed_distance, normed_distance >= 0.1 AS drifted
FROM drift_statistics WHERE NOT is_binary
