-- with: customers
SELECT * EXCLUDE (target) REPLACE (
        (CASE WHEN gender IN ('1', 'Male') THEN 1 WHEN gender IN ('0', 'Female') THEN 0 END)::BIGINT AS gender
    ),
    dr_amt_mtd_fcy_casa / nullif(cr_amt_mtd_fcy_casa, 0) AS debit_credit_ratio,
    dr_amt_mtd_fcy_casa / nullif(avg_casa_this_m + avg_td_last_2m, 0) AS cash_pressure,
    dr_amt_qtd_fcy_casa - cr_amt_qtd_fcy_casa AS pressure_score,
    dr_amt_mtd_fcy_casa / nullif(dr_amt_qtd_fcy_casa, 0) AS spend_velocity,
    cr_amt_mtd_fcy_casa / nullif(cr_amt_qtd_fcy_casa, 0) AS txn_velocity,
    (spend_velocity + txn_velocity) / 2 AS momentum_score,
    avg_casa_this_m / nullif(avg_bal_amt_6mtd_fcy_casa, 0) AS casa_trend,
    avg_bal_amt_ytd_fcy_casa / nullif(avg_bal_amt_6mtd_fcy_casa, 0) AS balance_change_ratio,
    dr_amt_mtd_fcy_casa / nullif(avg_bal_amt_ytd_fcy_casa, 0) AS utilization_ratio,
    max_loan_lmt - avg_loan_lmt AS loan_gap,
    max_loan_dsbr_amt / nullif(avg_loan_lmt, 0) AS loan_pressure_ratio,
    tenure_to_bank * utilization_ratio AS tenure_x_util,
    age * spend_velocity AS age_x_spend,
    if(age BETWEEN 22 AND 60, 1, 0)::BIGINT AS eligible_by_age,
    if(dr_amt_mtd_fcy_casa > cr_amt_mtd_fcy_casa, 1, 0)::BIGINT AS high_spend_flag,
    if(avg_casa_this_m < avg_bal_amt_6mtd_fcy_casa / 2, 1, 0)::BIGINT AS low_balance_flag,
    if(cr_amt_mtd_fcy_casa > 0 OR dr_amt_mtd_fcy_casa > 0, 1, 0)::BIGINT AS active_txn_flag,
    target
FROM customers
