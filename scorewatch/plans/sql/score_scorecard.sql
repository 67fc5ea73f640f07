-- with: feature_cells, scorecard_terms
SELECT customer_id, version_no, any_value(intercept) + sum(term) AS margin, 1 / (1 + exp(-margin)) AS propensity_score,
    propensity_score >= 0.5 AS will_open_card
FROM scorecard_terms GROUP BY customer_id, version_no
