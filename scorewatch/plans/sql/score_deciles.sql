-- with: all_scores, decile_rows
SELECT id AS score_id, customer_id, grp AS model_name, score, decile FROM decile_rows
