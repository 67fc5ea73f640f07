-- with: feature_cells, checked_cells
SELECT split_name, check_name, column_name, count(*) AS row_count,
    count(*) FILTER (kept IS NOT TRUE) AS violations, violations = 0 AS passed
FROM (
    SELECT split_name, column_name,
        CASE WHEN column_name IN ('debit_credit_ratio', 'utilization_ratio', 'loan_gap') THEN 'non_negative'
            WHEN column_name IN ('spend_velocity', 'momentum_score') THEN 'bounded'
            WHEN column_name = 'eligible_by_age' OR column_name LIKE '%flag' THEN 'binary'
            WHEN column_name = 'tenure_to_bank' THEN 'positive' WHEN column_name = 'max_loan_lmt' THEN 'max_not_below_avg'
        END AS check_name,
        CASE check_name WHEN 'non_negative' THEN v >= 0 WHEN 'binary' THEN v IN (0, 1) WHEN 'positive' THEN v > 0
            WHEN 'bounded' THEN v BETWEEN 0 AND if(column_name = 'spend_velocity', 10, 5) ELSE v >= average_limit
        END AS kept
    FROM checked_cells
    JOIN (SELECT customer_id, v AS average_limit FROM checked_cells WHERE column_name = 'avg_loan_lmt') USING (customer_id)
)
WHERE check_name IS NOT NULL
GROUP BY split_name, check_name, column_name
