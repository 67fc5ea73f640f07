-- with: feature_cells, customer_inputs, main_model, tree_scores, customers
WITH population AS (
    SELECT customers.*, score, row_number() OVER (ORDER BY score DESC, id) <= count(*) OVER () // 10 AS on_top
    FROM tree_scores JOIN customers ON id = customer_id
    WHERE id IN (SELECT customer_id FROM card_features WHERE split_name = 'valid')
)
SELECT metric, avg(x) FILTER (on_top) AS top_value, avg(x) AS overall_value
FROM unnest(['Avg Age', 'Male Ratio', 'Avg CASA', 'Avg Loan Limit', 'Avg Propensity Score']) WITH ORDINALITY AS m(metric, i)
LEFT JOIN (
    SELECT on_top, i, [age, if(gender IN ('1', 'Male'), 1, 0), avg_casa_this_m, avg_loan_lmt, score][i] AS x
    FROM population, range(1, 6) AS r(i)
) USING (i)
GROUP BY metric
