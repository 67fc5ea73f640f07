-- with: growth
SELECT rule_name, instance_name, label_text, min(scraped_at) AS started_at, max(scraped_at) AS last_breach_at,
    first(next_at ORDER BY scraped_at DESC) AS resolved_at, count(*) AS samples, max(sample_value) AS peak_value
FROM (
    SELECT *, sample_value > bound AS breach, lead(scraped_at) OVER so_far AS next_at,
        count(*) FILTER (sample_value <= bound) OVER so_far AS calm_samples
    FROM growth JOIN (
        VALUES ('score_warning', 'monitor_drift_score', 0.1::DOUBLE), ('score_critical', 'monitor_drift_score', 0.3),
            ('many_features', 'monitor_drifted_features', 5)
    ) AS rules(rule_name, metric, bound) USING (metric)
    WINDOW so_far AS (PARTITION BY rule_name, instance_name, label_text ORDER BY scraped_at)
)
WHERE breach
GROUP BY rule_name, instance_name, label_text, calm_samples
