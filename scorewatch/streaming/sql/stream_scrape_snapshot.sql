SELECT metric, instance_name, label_text, time_bucket(INTERVAL 30 SECONDS, scraped_at) AS interval_start, scraped_at, sample_value
FROM metric_samples WHERE isfinite(sample_value)
QUALIFY row_number() OVER (PARTITION BY metric, instance_name, label_text, interval_start ORDER BY scraped_at DESC) = 1
