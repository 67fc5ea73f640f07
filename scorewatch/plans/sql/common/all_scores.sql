labelled_scores AS (
    SELECT model_name AS grp, score_id AS id, customer_id, score FROM model_scores WHERE isfinite(score)
)
