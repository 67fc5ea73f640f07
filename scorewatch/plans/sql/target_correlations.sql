-- with: feature_cells
SELECT split_name, feature, count(v) AS pair_count, if(min(v) < max(v) AND min(y) < max(y), corr(v, y), NULL) AS correlation
FROM (SELECT *, if(target IN (0, 1), x, NULL) AS v, if(v IS NULL, NULL, target) AS y FROM feature_cells)
GROUP BY split_name, feature
