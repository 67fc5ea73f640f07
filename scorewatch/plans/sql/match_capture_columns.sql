-- with: feature_names, feature_cells, capture_cells
SELECT feature AS column_name, position IS NOT NULL AS in_reference, coalesce(known, 0) AS reference_values,
    count(capture_id) AS captures_with_key, count(x) AS current_values, min(received_at) AS first_seen,
    max(received_at) AS last_seen, reference_values > 0 AND current_values > 0 AS comparable
FROM feature_names
LEFT JOIN (SELECT feature, count(x) AS known FROM feature_cells WHERE split_name = 'valid' GROUP BY ALL) USING (feature)
FULL JOIN capture_cells USING (feature)
GROUP BY feature, position, known
