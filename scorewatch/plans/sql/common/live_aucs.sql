live_aucs AS (
    SELECT grp[1] AS model_name, grp[2] AS model_version, row_count AS customers, positives, auc AS live_auc, valid_auc,
        (valid_auc - auc) / nullif(valid_auc, 0) AS relative_drop
    FROM separation LEFT JOIN versions ON model_name = grp[1] AND version_no::VARCHAR = grp[2]
)
