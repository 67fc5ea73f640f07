-- with: run_values, live_scores, separation, live_aucs
SELECT *, coalesce(relative_drop > 0.05, false) AS needs_retrain FROM live_aucs
