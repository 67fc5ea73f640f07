buckets AS (
    SELECT five_minutes AS window_start, le, count(*) FILTER (prediction_seconds <= le) AS count
    FROM calls, unnest([0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1, 'inf'::DOUBLE]) AS bounds(le)
    WHERE predicted AND isfinite(prediction_seconds)
    GROUP BY ALL
)
