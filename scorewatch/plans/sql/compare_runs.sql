-- with: run_values
SELECT v.model_name, v.version_no, metric, p.version_no AS previous_version, a.metric_value AS new_value,
    b.metric_value AS old_value, new_value - old_value AS difference, new_value >= old_value AS not_worse
FROM versions v
ASOF JOIN versions p ON v.model_name = p.model_name AND v.version_no > p.version_no
CROSS JOIN unnest(['valid_auc', 'valid_ks', 'valid_lift10']) AS m(metric)
LEFT JOIN run_values a ON a.run_id = v.run_id AND a.kind = 'metric' AND a.entry_key = metric
LEFT JOIN run_values b ON b.run_id = p.run_id AND b.kind = 'metric' AND b.entry_key = metric
