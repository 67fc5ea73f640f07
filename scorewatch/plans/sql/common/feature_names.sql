-- The features in canonical order.
feature_names AS (
    SELECT feature, position,
        feature IN ('gender', 'eligible_by_age', 'high_spend_flag', 'low_balance_flag', 'active_txn_flag') AS is_binary
    FROM unnest([
        'age', 'gender', 'tenure_to_bank', 'avg_casa_this_m', 'avg_bal_amt_6mtd_fcy_casa',
        'avg_bal_amt_ytd_fcy_casa', 'cr_amt_mtd_fcy_casa', 'dr_amt_mtd_fcy_casa', 'cr_amt_qtd_fcy_casa',
        'dr_amt_qtd_fcy_casa', 'avg_loan_lmt', 'max_loan_lmt', 'max_loan_dsbr_amt', 'avg_loan_duration',
        'avg_td_last_2m', 'sum_td_this_m', 'debit_credit_ratio', 'cash_pressure', 'pressure_score',
        'spend_velocity', 'txn_velocity', 'momentum_score', 'casa_trend', 'balance_change_ratio',
        'utilization_ratio', 'loan_gap', 'loan_pressure_ratio', 'tenure_x_util', 'age_x_spend',
        'eligible_by_age', 'high_spend_flag', 'low_balance_flag', 'active_txn_flag'
    ]) WITH ORDINALITY AS names(feature, position)
)
