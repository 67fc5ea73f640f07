-- with: calls
SELECT time_bucket(INTERVAL 30 SECONDS, called_at) - to_seconds(30 * back) AS window_start, http_method, endpoint, status,
    window_start + INTERVAL 60 SECONDS AS window_end, count(*) AS requests, count(*) / 60 AS per_second
FROM calls, range(2) AS r(back)
GROUP BY ALL
