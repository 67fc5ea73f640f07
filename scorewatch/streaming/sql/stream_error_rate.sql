-- with: calls
SELECT *, errors / 300 / (errors / 300 + predictions / 300 + 0.0001) AS error_rate,
    CASE WHEN error_rate >= 0.05 THEN 'red' WHEN error_rate >= 0.01 THEN 'yellow' ELSE 'green' END AS color
FROM (
    SELECT time_bucket(INTERVAL 30 SECONDS, called_at) - to_seconds(30 * back) AS window_start,
        window_start + INTERVAL 300 SECONDS AS window_end, count(*) FILTER (predicted) AS predictions, count(error_type) AS errors
    FROM calls, range(10) AS r(back)
    WHERE predicted OR error_type IS NOT NULL
    GROUP BY ALL
)
