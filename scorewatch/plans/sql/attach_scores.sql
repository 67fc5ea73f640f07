SELECT customer_id, age, gender,
    arg_max(score, score_id) FILTER (model_name = 'baseline') AS baseline_score,
    arg_max(score, score_id) FILTER (model_name = 'challenger') AS challenger_score,
    arg_max(score, score_id) FILTER (model_name = 'champion') AS champion_score,
    champion_score >= 0.5 AS will_open_card
FROM card_customers LEFT JOIN (SELECT * FROM model_scores WHERE isfinite(score)) USING (customer_id)
GROUP BY customer_id, age, gender
