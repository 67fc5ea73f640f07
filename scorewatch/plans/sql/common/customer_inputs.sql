inputs AS (SELECT customer_id AS id, feature, x FROM feature_cells)
