-- with: feature_cells
SELECT * EXCLUDE (target), target
FROM (
    SELECT customer_id, split_name, target, feature, (x - mean) / if(deviation = 0, 1, deviation) AS z
    FROM feature_cells LEFT JOIN (
        SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation FROM feature_cells WHERE split_name = 'train' GROUP BY ALL
    ) USING (feature)
) PIVOT (max(z) FOR feature IN (
    'age', 'gender', 'tenure_to_bank', 'avg_casa_this_m', 'avg_bal_amt_6mtd_fcy_casa',
    'avg_bal_amt_ytd_fcy_casa', 'cr_amt_mtd_fcy_casa', 'dr_amt_mtd_fcy_casa', 'cr_amt_qtd_fcy_casa',
    'dr_amt_qtd_fcy_casa', 'avg_loan_lmt', 'max_loan_lmt', 'max_loan_dsbr_amt', 'avg_loan_duration',
    'avg_td_last_2m', 'sum_td_this_m', 'debit_credit_ratio', 'cash_pressure', 'pressure_score',
    'spend_velocity', 'txn_velocity', 'momentum_score', 'casa_trend', 'balance_change_ratio',
    'utilization_ratio', 'loan_gap', 'loan_pressure_ratio', 'tenure_x_util', 'age_x_spend',
    'eligible_by_age', 'high_spend_flag', 'low_balance_flag', 'active_txn_flag'
))
