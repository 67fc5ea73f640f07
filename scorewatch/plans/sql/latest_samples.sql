SELECT *, last_value IS NOT NULL
    AND row_number() OVER (PARTITION BY metric ORDER BY last_value DESC NULLS LAST, instance_name, label_text) = 1 AS is_top
FROM (
    SELECT metric, instance_name, label_text, arg_max(sample_value, scraped_at) FILTER (isfinite(sample_value)) AS last_value,
        max(scraped_at) FILTER (isfinite(sample_value)) AS last_value_at, max(scraped_at) AS last_scraped_at
    FROM metric_samples GROUP BY ALL
)
