-- with: growth
SELECT metric, instance_name, label_text, g.scraped_at, count(*) AS samples,
    list_sum(list(e.grown ORDER BY e.scraped_at)[2:]) AS increase,
    increase / ((epoch_us(g.scraped_at) - epoch_us(min(e.scraped_at))) / 1e6) AS per_second
FROM growth g JOIN growth e USING (metric, instance_name, label_text)
WHERE metric IN ('api_requests_total', 'model_predictions_total', 'model_propensity_score_bucket')
    AND e.scraped_at <= g.scraped_at
    AND e.scraped_at > g.scraped_at - to_seconds(if(metric = 'api_requests_total', 60, 300))
GROUP BY metric, instance_name, label_text, g.scraped_at
