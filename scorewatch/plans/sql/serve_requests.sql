-- with: feature_names, request_inputs, main_model, tree_scores
SELECT request_id, customer_id,
    CASE WHEN serving = 0 THEN 503 WHEN (len(features) = 33 AND list_count(features) = 33) IS NOT TRUE THEN 400
        WHEN score IS NULL THEN 500 ELSE 200 END AS status,
    CASE status WHEN 503 THEN 'model_not_loaded' WHEN 400 THEN 'bad_input' WHEN 500 THEN 'inference_error' END AS error_type,
    round(score, 6) AS propensity_score, score >= 0.5 AS will_open_card, if(status = 200, 0.5::DOUBLE, NULL) AS threshold,
    if(status = 200, 'card_uptake', NULL) AS model_name, version_no::VARCHAR AS model_version
FROM requests LEFT JOIN tree_scores ON id = request_id CROSS JOIN (SELECT count(*) AS serving FROM models)
