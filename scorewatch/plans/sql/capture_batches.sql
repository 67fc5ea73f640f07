-- with: upload_bodies
WITH records AS (
    SELECT upload_id, received_at, len(records)::INT AS added, unnest(records) AS record,
        generate_subscripts(records, 1)::INT AS record_no
    FROM upload_bodies WHERE endpoint = '/capture/batch'
),
extracted AS (
    SELECT upload_id, record_no, added,
        if(json_type(record, '$.timestamp') = 'VARCHAR' AND (record ->> 'timestamp') != '', record ->> 'timestamp',
            strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f')) AS record_time,
        if(json_type(record, '$.model_version') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), record ->> 'model_version', NULL) AS model_version,
        unnest(json_transform(record, '{
            "propensity_score": "JSON", "age": "JSON", "gender": "JSON", "tenure_to_bank": "JSON",
            "avg_casa_this_m": "JSON", "avg_bal_amt_6mtd_fcy_casa": "JSON",
            "avg_bal_amt_ytd_fcy_casa": "JSON", "cr_amt_mtd_fcy_casa": "JSON",
            "dr_amt_mtd_fcy_casa": "JSON", "cr_amt_qtd_fcy_casa": "JSON", "dr_amt_qtd_fcy_casa": "JSON",
            "avg_loan_lmt": "JSON", "max_loan_lmt": "JSON", "max_loan_dsbr_amt": "JSON",
            "avg_loan_duration": "JSON", "avg_td_last_2m": "JSON", "sum_td_this_m": "JSON",
            "debit_credit_ratio": "JSON", "cash_pressure": "JSON", "pressure_score": "JSON",
            "spend_velocity": "JSON", "txn_velocity": "JSON", "momentum_score": "JSON",
            "casa_trend": "JSON", "balance_change_ratio": "JSON", "utilization_ratio": "JSON",
            "loan_gap": "JSON", "loan_pressure_ratio": "JSON", "tenure_x_util": "JSON",
            "age_x_spend": "JSON", "eligible_by_age": "JSON", "high_spend_flag": "JSON",
            "low_balance_flag": "JSON", "active_txn_flag": "JSON"
        }'))
    FROM records
),
typed AS (
    SELECT upload_id, record_no, added, record_time, model_version,
        CASE WHEN json_type(COLUMNS(* EXCLUDE (upload_id, record_no, added, record_time, model_version))) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN COLUMNS(* EXCLUDE (upload_id, record_no, added, record_time, model_version))::DOUBLE END
    FROM extracted
)
SELECT upload_id, record_no, added, record_time, propensity_score,
    * EXCLUDE (upload_id, record_no, added, record_time, propensity_score)
FROM typed
