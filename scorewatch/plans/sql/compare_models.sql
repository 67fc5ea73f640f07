-- with: labelled_scores, separation
SELECT grp AS model_name, row_count, target_rate, auc, ks, lift10,
    (row_number() OVER (ORDER BY auc DESC NULLS LAST, grp))::INT AS auc_rank,
    coalesce(auc > 0.75 AND ks > 0.35 AND lift10 > 2, false) AS meets_targets
FROM separation
