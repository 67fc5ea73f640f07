-- with: feature_cells, customer_inputs, main_versions, tree_scores, version_scores, separation
SELECT version_no, stage, coalesce(row_count, 0) AS test_rows, auc, ks, lift10,
    (row_number() OVER (ORDER BY auc DESC NULLS LAST, version_no DESC))::INT AS auc_rank,
    coalesce(auc > 0.75 AND ks > 0.35 AND lift10 > 2, false) AS meets_targets
FROM models LEFT JOIN separation ON grp = version_no
