-- One row per customer and feature: raw as stored, and x where that is finite.
feature_cells AS (
    SELECT customer_id, split_name, target, feature, raw, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (
        SELECT customer_id, split_name, target, COLUMNS(* EXCLUDE (customer_id, split_name, target))::DOUBLE
        FROM card_features
    ) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (customer_id, split_name, target))))
)
