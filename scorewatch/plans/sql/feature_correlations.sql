-- with: feature_names, feature_cells
SELECT feature_a, feature_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM feature_names a, feature_names b)
LEFT JOIN (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pair_count,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM feature_cells a JOIN feature_cells b USING (customer_id)
    WHERE a.split_name = 'train' AND a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY ALL
) USING (feature_a, feature_b)
