SELECT model_name, count(*) AS row_count, count(x) AS scored_rows, avg(x) AS mean_score, max(x) AS max_score,
    count(*) FILTER (x >= 0.5) AS will_open, avg((x >= 0.5)::INT) AS will_open_share
FROM (SELECT model_name, if(isfinite(score), score, NULL) AS x FROM model_scores)
GROUP BY model_name
