-- Every statistic of every feature in each comparison. The normal and chi-square tails are integrals of
-- the chi density, taken by Simpson's rule.
sides AS (
    SELECT grp, feature, x, 1 AS r, 0 AS c FROM feature_cells, comparisons WHERE split_name = 'valid' AND x IS NOT NULL
    UNION ALL
    SELECT grp, feature, x, 0, 1 FROM capture_cells JOIN members USING (capture_id) WHERE x IS NOT NULL
),
steps AS (
    SELECT *, r / n AS p, c / m AS q, abs(sum(r) OVER so_far / n - sum(c) OVER so_far / m) AS gap,
        lead(x) OVER so_far - x AS width
    FROM (
        SELECT grp, feature, x, sum(r) AS r, sum(c) AS c,
            nullif(sum(sum(r)) OVER (PARTITION BY grp, feature), 0) AS n,
            nullif(sum(sum(c)) OVER (PARTITION BY grp, feature), 0) AS m
        FROM sides GROUP BY grp, feature, x
    )
    WINDOW so_far AS (PARTITION BY grp, feature ORDER BY x)
),
measures AS (
    SELECT grp, feature, max(n) AS n, max(m) AS m, count(*) AS distinct_values, max(gap) AS ks,
        sum(gap * coalesce(width, 0)) AS area,
        sum(if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q)))) / 2 AS divergence,
        if(min(r) > 0, sum(pow(c - p * m, 2) / (p * m)), NULL) AS chi_square,
        arg_max(r, x) AS r_top, arg_max(c, x) AS c_top, sum(r * (x = 1)::INT) AS r_ones, sum(c * (x = 1)::INT) AS c_ones
    FROM steps GROUP BY ALL
),
scaled AS (
    SELECT *, n IS NOT NULL AND m IS NOT NULL AS tested, ks * sqrt(n * m / (n + m)) AS scaled_ks,
        (r_top / n - c_top / m)
            / nullif(sqrt((r_top + c_top) * (n + m - r_top - c_top) / (n * m * (n + m))), 0) AS z_top,
        (r_ones / n - c_ones / m)
            / nullif(sqrt((r_ones + c_ones) * (n + m - r_ones - c_ones) / (n * m * (n + m))), 0) AS z_ones
    FROM comparisons CROSS JOIN feature_names LEFT JOIN measures USING (grp, feature)
    LEFT JOIN (
        SELECT feature, stddev_pop(x) AS reference_std FROM feature_cells WHERE split_name = 'valid' GROUP BY ALL
    ) USING (feature)
),
chi_tails AS (
    SELECT grp, feature, kind,
        sum(CASE WHEN i IN (0, 4000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END / 600
            * pow(root + i / 200, k - 1) * exp(-pow(root + i / 200, 2) / 2 - (k / 2 - 1) * ln(2) - lgamma(k / 2))) AS tail
    FROM (
        SELECT grp, feature, 'top' AS kind, abs(z_top) AS root, 1 AS k FROM scaled WHERE distinct_values <= 2
        UNION ALL SELECT grp, feature, 'ones', abs(z_ones), 1 FROM scaled WHERE is_binary
        UNION ALL SELECT grp, feature, 'chi', sqrt(chi_square), distinct_values - 1 FROM scaled
        WHERE distinct_values > 1 AND (is_binary OR distinct_values <= 5)
    ), range(4001) AS grid(i)
    GROUP BY ALL
),
raw_p_values AS (
    SELECT s.*,
        if(scaled_ks < 0.05, 1, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * pow(scaled_ks, 2)) FOR k IN range(1, 201)])) AS p_ks,
        CASE WHEN distinct_values = 1 THEN 1 ELSE coalesce(t.chi, 0) END AS p_chi,
        coalesce(t.top, 1) AS p_top, coalesce(t.ones, 1) AS p_ones
    FROM scaled s LEFT JOIN (PIVOT chi_tails ON kind IN ('top', 'ones', 'chi') USING max(tail)) t USING (grp, feature)
),
drift_statistics AS (
    SELECT * EXCLUDE (p_ks, p_chi, p_top, p_ones),
        coalesce(n, 0)::BIGINT AS reference_count, coalesce(m, 0)::BIGINT AS current_count,
        area / greatest(reference_std, 0.001) AS normed_distance,
        if(tested, sqrt(greatest(divergence, 0)), NULL) AS js_distance,
        CASE WHEN NOT tested THEN NULL WHEN COLUMNS('^p_') < 1e-9 THEN 0 ELSE least(COLUMNS('^p_'), 1) END
    FROM raw_p_values
)
