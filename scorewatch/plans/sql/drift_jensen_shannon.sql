-- with: feature_names, feature_cells, capture_cells, all_captures, drift_statistics
SELECT feature, reference_count, current_count, coalesce(distinct_values, 0) AS categories, js_distance AS distance,
    js_distance >= 0.1 AS drifted
FROM drift_statistics WHERE is_binary
