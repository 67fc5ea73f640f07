-- with: feature_names, feature_cells
SELECT split_name, feature, x::INT AS flag_value, count(*) AS customers, sum(target)::BIGINT AS positives,
    avg(target) AS target_rate, avg(target) / nullif(any_value(split_rate), 0) AS lift
FROM feature_cells JOIN feature_names USING (feature)
JOIN (SELECT split_name, avg(target) AS split_rate FROM card_features WHERE target IN (0, 1) GROUP BY ALL) USING (split_name)
WHERE is_binary AND x IN (0, 1) AND target IN (0, 1)
GROUP BY split_name, feature, x
