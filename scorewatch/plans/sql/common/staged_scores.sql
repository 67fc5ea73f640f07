labelled_scores AS (
    SELECT tree_no + 1 AS grp, id, intercept + sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_no) AS score, target
    FROM reached JOIN card_features ON id = customer_id
    WHERE split_name = 'valid' AND target IN (0, 1)
)
