-- with: feature_names, feature_cells, capture_cells, newest_captures, drift_statistics, drift_tests, run_values, live_scores, separation, live_aucs, main_model
SELECT *, coalesce(if(signal IN ('many_features', 'model_age'), observed >= threshold, observed > threshold), false) AS triggered
FROM (
    VALUES ('drift', (SELECT drift_score FROM verdicts WHERE analysed), 0.1::DOUBLE),
        ('severe_drift', (SELECT drift_score FROM verdicts WHERE analysed), 0.3),
        ('many_features', (SELECT drifted_count FROM verdicts WHERE analysed), 3),
        ('auc_drop', (SELECT relative_drop FROM live_aucs JOIN models USING (model_name) WHERE model_version = version_no::VARCHAR), 0.05),
        ('model_age', (SELECT (epoch_us(max(called_at)) - epoch_us(max(created_at))) / 86400e6 FROM api_calls, models), 30)
) AS signals(signal, observed, threshold)
