-- with: growth
SELECT metric, instance_name, label_text, window_start, count(*) AS samples,
    count(*) FILTER (sample_value < previous) AS resets, sum(grown) AS increase, sum(grown) / 300 AS per_second
FROM growth WHERE regexp_matches(metric, '_(total|bucket|sum|count)$')
GROUP BY ALL
