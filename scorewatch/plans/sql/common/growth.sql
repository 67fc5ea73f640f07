-- Each finite sample once, with its series' growth since the sample before it.
growth AS (
    SELECT *, lag(sample_value) OVER (PARTITION BY metric, instance_name, label_text ORDER BY scraped_at) AS previous,
        CASE WHEN previous IS NULL THEN 0 WHEN sample_value < previous THEN sample_value
            ELSE sample_value - previous END AS grown,
        time_bucket(INTERVAL 5 MINUTES, scraped_at) AS window_start
    FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(sample_value))
)
