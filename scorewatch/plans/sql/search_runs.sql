WITH last_entries AS (
    SELECT experiment, run_id, kind || ':' || entry_key AS name, param_value, if(isfinite(metric_value), metric_value, NULL) AS x,
        min(logged_at) OVER (PARTITION BY experiment, run_id) AS started_at
    FROM run_log
    QUALIFY row_number() OVER (PARTITION BY experiment, run_id, kind, entry_key ORDER BY logged_at DESC, entry_id DESC) = 1
),
runs AS (
    SELECT experiment, run_id, started_at,
        max(param_value) FILTER (name = 'param:learning_rate') AS learning_rate,
        max(param_value) FILTER (name = 'param:num_leaves') AS num_leaves,
        max(x) FILTER (name = 'metric:valid_auc') AS valid_auc, max(x) FILTER (name = 'metric:valid_ks') AS valid_ks,
        max(x) FILTER (name = 'metric:valid_lift10') AS valid_lift10, max(x) FILTER (name = 'metric:test_auc') AS test_auc
    FROM last_entries GROUP BY ALL
)
SELECT *, coalesce(valid_ks > 0.35 AND valid_lift10 > 2, false) AS meets_targets,
    (row_number() OVER (PARTITION BY experiment ORDER BY valid_auc DESC, run_id))::INT AS auc_rank
FROM runs WHERE valid_auc > 0.75
