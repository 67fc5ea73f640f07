-- with: feature_cells, scorecard_terms
SELECT feature, weight, count(*) AS explained_rows, avg(abs(contribution)) AS mean_abs_contribution,
    (row_number() OVER (ORDER BY mean_abs_contribution DESC, feature))::INT AS importance_rank
FROM (SELECT *, term - avg(term) OVER (PARTITION BY feature) AS contribution FROM scorecard_terms WHERE split_name = 'valid')
GROUP BY feature, weight
