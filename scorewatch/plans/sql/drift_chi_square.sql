-- with: feature_names, feature_cells, capture_cells, all_captures, drift_statistics
SELECT feature, reference_count, current_count, coalesce(distinct_values, 0) AS categories, chi_square AS statistic,
    p_chi AS p_value, p_chi < 0.05 AS drifted
FROM drift_statistics WHERE is_binary
