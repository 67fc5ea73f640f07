-- with: feature_names, feature_cells, checked_cells
SELECT *, NOT (
        is_constant AND column_name IN (SELECT feature FROM feature_names WHERE NOT is_binary)
        OR coalesce(abs(skewness) >= 1000, false)
        OR column_name IN ('tenure_x_util', 'age_x_spend') AND NOT any_nonzero
    ) AS passed
FROM (
    SELECT column_name, count(v) AS value_count, count(DISTINCT v) AS distinct_values,
        if(value_count > 2 AND distinct_values > 1,
            avg(pow(d, 3)) / pow(avg(d * d), 1.5) * sqrt(value_count * (value_count - 1)) / (value_count - 2), NULL) AS skewness,
        distinct_values = 1 AS is_constant, count(*) FILTER (v != 0) > 0 AS any_nonzero
    FROM (SELECT feature AS column_name FROM feature_names UNION ALL SELECT 'target')
    LEFT JOIN (
        SELECT column_name, v, v - favg(v) OVER (PARTITION BY column_name) AS d
        FROM checked_cells WHERE split_name = 'train' AND isfinite(v)
    ) USING (column_name)
    GROUP BY column_name
)
