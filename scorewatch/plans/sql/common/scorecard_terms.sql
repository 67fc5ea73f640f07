scorecard AS (
    SELECT * FROM model_registry WHERE model_name = 'card_uptake_linear' AND stage = 'Production'
    ORDER BY version_no DESC LIMIT 1
),
scorecard_terms AS (
    SELECT customer_id, split_name, version_no, intercept, feature, weight,
        coalesce(weight * (x - center) / spread, 0) AS term
    FROM feature_cells JOIN (SELECT version_no, intercept, unnest(weights, recursive := true) FROM scorecard) USING (feature)
)
