requests AS (SELECT DISTINCT ON (request_id) * FROM predict_requests),
request_cells AS (
    SELECT request_id AS id, feature, features[position] AS raw, is_binary OR feature = 'age' AS is_integer
    FROM requests, feature_names
    WHERE len(features) = 33 AND list_count(features) = 33
),
inputs AS (
    SELECT id, feature,
        CASE WHEN is_integer AND isnan(raw) THEN 0 WHEN NOT isfinite(raw) THEN NULL
            WHEN is_integer THEN round_even(raw, 0) ELSE raw END AS x
    FROM request_cells
    QUALIFY NOT bool_or(is_integer AND isinf(raw)) OVER (PARTITION BY id)
)
