-- The last entry of each run under each kind and key.
run_values AS (
    SELECT run_id, kind, entry_key, CASE WHEN isfinite(metric_value) THEN metric_value END AS metric_value
    FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, kind, entry_key ORDER BY logged_at DESC, entry_id DESC) = 1
),
versions AS (
    SELECT model_name, version_no, stage, r.run_id, created_at, metric_value AS valid_auc
    FROM model_registry r
    LEFT JOIN run_values v ON v.run_id = r.run_id AND kind = 'metric' AND entry_key = 'valid_auc'
)
