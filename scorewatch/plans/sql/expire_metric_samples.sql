SELECT (scraped_at AT TIME ZONE 'UTC')::DATE AS sample_date, metric, count(*) FILTER (recent) AS kept,
    count(*) FILTER (NOT recent) AS expired
FROM (SELECT DISTINCT *, scraped_at >= max(scraped_at) OVER () - INTERVAL 720 HOURS AS recent FROM metric_samples)
GROUP BY ALL
