labelled_scores AS (
    SELECT version_no AS grp, id, score, target FROM tree_scores JOIN card_features ON id = customer_id
    WHERE split_name = 'test' AND target IN (0, 1)
)
