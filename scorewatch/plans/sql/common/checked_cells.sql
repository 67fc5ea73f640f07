-- The features and the target in long form, with NaN as null.
checked_cells AS (
    SELECT customer_id, split_name, feature AS column_name, if(isnan(raw), NULL, raw) + 0 AS v FROM feature_cells
    UNION ALL SELECT customer_id, split_name, 'target', target FROM card_features
),
whole_rows AS (SELECT customer_id, split_name, list(v ORDER BY column_name) AS content FROM checked_cells GROUP BY ALL)
