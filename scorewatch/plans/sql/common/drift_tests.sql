drift_tests AS (
    SELECT grp, feature, position, reference_count, current_count, coalesce(distinct_values, 0) AS distinct_values,
        CASE WHEN NOT tested THEN NULL
            WHEN n > 1000 THEN if(distinct_values <= 5, 'jensen_shannon', 'wasserstein')
            WHEN distinct_values <= 2 THEN 'proportion_z' WHEN distinct_values <= 5 THEN 'chi_square' ELSE 'ks'
        END AS test_name,
        CASE test_name WHEN 'jensen_shannon' THEN js_distance WHEN 'wasserstein' THEN normed_distance
            WHEN 'proportion_z' THEN p_top WHEN 'chi_square' THEN p_chi WHEN 'ks' THEN p_ks
        END AS drift_value,
        if(n > 1000, drift_value >= 0.1, drift_value < 0.05) AS drifted
    FROM drift_statistics
),
verdicts AS (
    SELECT grp, reference_samples, current_samples,
        reference_samples > 0 AND current_samples >= 100 AS analysed,
        count(drifted)::INT AS total_features, (count(*) FILTER (drifted))::INT AS drifted_count,
        coalesce(avg(drifted::INT), 0) AS drift_score,
        coalesce(list(feature ORDER BY position) FILTER (drifted), []) AS drifted_features
    FROM drift_tests
    JOIN (
        SELECT grp, count(capture_id) AS current_samples FROM comparisons LEFT JOIN members USING (grp) GROUP BY grp
    ) USING (grp)
    CROSS JOIN (SELECT count(*) AS reference_samples FROM card_features WHERE split_name = 'valid')
    GROUP BY grp, reference_samples, current_samples
)
