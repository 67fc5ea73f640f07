-- with: feature_cells, customer_inputs, main_model, tree_scores
SELECT customer_id, split_name, version_no, score AS propensity_score, score >= 0.5 AS will_open_card
FROM tree_scores JOIN card_features ON id = customer_id
