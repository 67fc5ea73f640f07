labelled_scores AS (
    SELECT [model_name, model_version] AS grp, customer_id AS id, propensity_score AS score, target
    FROM api_calls JOIN (SELECT DISTINCT customer_id, target FROM card_customers) USING (customer_id)
    WHERE http_method = 'POST' AND endpoint = '/predict' AND status = 200 AND isfinite(propensity_score)
        AND model_version IS NOT NULL AND target IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY grp, customer_id ORDER BY called_at DESC, call_id DESC) = 1
)
