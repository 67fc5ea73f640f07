-- with: feature_names, feature_cells, capture_cells
WITH sides AS (
    SELECT feature, x + 0 AS x, 1 AS r, 0 AS c FROM feature_cells WHERE split_name = 'valid' AND x IS NOT NULL
    UNION ALL
    SELECT feature, x + 0, 0, 1 FROM capture_cells SEMI JOIN feature_names USING (feature) WHERE x IS NOT NULL
),
spans AS (SELECT feature, min(x) AS lo, max(x) AS hi, count(DISTINCT x) <= 5 AS few FROM sides GROUP BY feature),
bins AS (
    SELECT DISTINCT feature, dense_rank() OVER (PARTITION BY feature ORDER BY x) - 1 AS bin_no,
        x AS lower_edge, x AS upper_edge, true AS closed
    FROM sides JOIN spans USING (feature) WHERE few
    UNION ALL
    SELECT feature, i, lo + i * ((hi - lo) / 30), if(i = 29, hi, lo + (i + 1) * ((hi - lo) / 30)), i = 29
    FROM spans, range(30) AS steps(i) WHERE NOT few
),
counted AS (
    SELECT bins.feature, bin_no::INT AS bin_no, lower_edge, upper_edge,
        coalesce(sum(r), 0)::BIGINT AS reference_count, coalesce(sum(c), 0)::BIGINT AS current_count
    FROM bins LEFT JOIN sides
        ON bins.feature = sides.feature AND x >= lower_edge AND x <= upper_edge AND (x < upper_edge OR closed)
    GROUP BY ALL
)
SELECT *, reference_count / nullif(sum(reference_count) OVER whole, 0) AS reference_share,
    current_count / nullif(sum(current_count) OVER whole, 0) AS current_share
FROM counted WINDOW whole AS (PARTITION BY feature)
