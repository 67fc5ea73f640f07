-- with: feature_names
SELECT capture_id, received_at,
    if(client_time != '', client_time, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f')) AS record_time,
    if(isfinite(prediction), prediction, NULL) AS prediction,
    if(isfinite(propensity_score), propensity_score, NULL) AS propensity_score, model_version,
    (cardinality(features) - known_keys)::INT AS other_keys, wide.* EXCLUDE (capture_id, known_keys)
FROM captures JOIN (
    SELECT capture_id, feature, if(isfinite(features[feature]), features[feature], NULL) AS x,
        count(*) FILTER (map_contains(features, feature)) OVER (PARTITION BY capture_id) AS known_keys
    FROM captures, feature_names
) PIVOT (max(x) FOR feature IN (
    'age', 'gender', 'tenure_to_bank', 'avg_casa_this_m', 'avg_bal_amt_6mtd_fcy_casa',
    'avg_bal_amt_ytd_fcy_casa', 'cr_amt_mtd_fcy_casa', 'dr_amt_mtd_fcy_casa', 'cr_amt_qtd_fcy_casa',
    'dr_amt_qtd_fcy_casa', 'avg_loan_lmt', 'max_loan_lmt', 'max_loan_dsbr_amt', 'avg_loan_duration',
    'avg_td_last_2m', 'sum_td_this_m', 'debit_credit_ratio', 'cash_pressure', 'pressure_score',
    'spend_velocity', 'txn_velocity', 'momentum_score', 'casa_trend', 'balance_change_ratio',
    'utilization_ratio', 'loan_gap', 'loan_pressure_ratio', 'tenure_x_util', 'age_x_spend',
    'eligible_by_age', 'high_spend_flag', 'low_balance_flag', 'active_txn_flag'
)) AS wide USING (capture_id)
