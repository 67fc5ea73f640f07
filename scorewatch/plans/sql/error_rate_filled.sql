-- with: calls
SELECT *, errors / 300 / (errors / 300 + predictions / 300 + 0.0001) AS error_rate,
    (sum(predictions) OVER (ORDER BY window_start))::BIGINT AS cum_predictions,
    (sum(errors) OVER (ORDER BY window_start))::BIGINT AS cum_errors
FROM (
    SELECT window_start, count(call_id) AS requests, count(*) FILTER (predicted) AS predictions, count(error_type) AS errors
    FROM (SELECT unnest(generate_series(min(five_minutes), max(five_minutes), INTERVAL 5 MINUTES)) AS window_start FROM calls)
    LEFT JOIN calls ON five_minutes = window_start
    GROUP BY ALL
)
