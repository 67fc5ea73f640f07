-- with: growth
SELECT instance_name, label_text, window_start, sum(if(metric LIKE '%sum', grown, 0)) AS score_sum,
    sum(if(metric LIKE '%count', grown, 0)) AS score_count, score_sum / nullif(score_count, 0) AS mean_score
FROM growth WHERE metric IN ('model_propensity_score_sum', 'model_propensity_score_count')
GROUP BY instance_name, label_text, window_start
