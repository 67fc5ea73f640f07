-- with: feature_cells, customer_inputs, main_model, tree_scores, staged_scores, separation
SELECT s.grp AS iteration, s.auc AS valid_auc, first(earlier.grp ORDER BY earlier.auc DESC, earlier.grp) AS best_iteration,
    s.grp - best_iteration AS rounds_without_gain
FROM separation s JOIN separation earlier ON earlier.grp <= s.grp
WHERE s.auc IS NOT NULL
GROUP BY s.grp, s.auc
