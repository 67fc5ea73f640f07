-- with: feature_names, request_inputs, main_model, tree_scores
SELECT request_id, received_at, customer_id, round(score, 6) AS propensity_score, score >= 0.5 AS will_open_card,
    version_no::VARCHAR AS model_version
FROM requests JOIN tree_scores ON id = request_id
