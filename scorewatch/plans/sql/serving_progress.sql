-- with: feature_names, request_inputs, main_model, tree_scores
SELECT count(*) OVER so_far AS requests, received_at, count(score) OVER so_far AS successes,
    count(*) OVER so_far - count(score) OVER so_far AS errors, avg(round(score, 6)) OVER so_far AS mean_score
FROM requests LEFT JOIN tree_scores ON id = request_id
WINDOW so_far AS (ORDER BY received_at, request_id)
QUALIFY count(*) OVER so_far % 50 = 0 OR count(*) OVER so_far = count(*) OVER ()
