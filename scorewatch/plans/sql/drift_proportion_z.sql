-- with: feature_names, feature_cells, capture_cells, all_captures, drift_statistics
SELECT feature, reference_count, current_count, r_ones / n AS reference_share, c_ones / m AS current_share, z_ones AS z,
    p_ones AS p_value, p_ones < 0.05 AS drifted
FROM drift_statistics WHERE is_binary
