-- Interpolated quantiles of the cumulative buckets (window_start, le, count).
bucket_steps AS (
    SELECT *, lag(le, 1, 0) OVER rising AS lo, lag(count, 1, 0) OVER rising AS below,
        coalesce(max(count) FILTER (isinf(le)) OVER (PARTITION BY window_start), 0) AS observations
    FROM buckets WINDOW rising AS (PARTITION BY window_start ORDER BY le)
),
bucket_quantiles AS (
    PIVOT (
        SELECT window_start, observations, name,
            CASE WHEN observations <= 0 THEN 0 WHEN isinf(le) THEN lo
                ELSE lo + (le - lo) * (q * observations - below) / (count - below) END AS quantile
        FROM bucket_steps, (VALUES ('p50', 0.5::DOUBLE), ('p95', 0.95), ('p99', 0.99)) AS levels(name, q)
        WHERE count >= q * observations OR observations <= 0
        QUALIFY row_number() OVER (PARTITION BY window_start, name ORDER BY le) = 1
    ) ON name IN ('p50', 'p95', 'p99') USING max(quantile)
)
