champion_cohort AS (
    SELECT customer_id, row_number() OVER (ORDER BY propensity_score DESC, customer_id) AS score_rank, propensity_score
    FROM (
        SELECT customer_id, arg_max(score, score_id) AS propensity_score
        FROM model_scores WHERE model_name = 'champion' AND isfinite(score) GROUP BY ALL
    )
    WHERE customer_id IN (SELECT customer_id FROM card_customers)
    QUALIFY score_rank <= count(*) OVER () // 10
)
