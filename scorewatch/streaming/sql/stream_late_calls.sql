-- with: calls
SELECT five_minutes AS window_start, count(*) FILTER (delay <= 600) AS on_time_calls,
    count(*) FILTER (delay > 600) AS late_calls, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(logged_at) - epoch_us(called_at)) / 1e6 AS delay FROM calls)
GROUP BY ALL
