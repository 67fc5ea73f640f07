-- Walks every row of inputs down every tree of models.
tree_nodes AS (SELECT version_no, unnest(nodes, recursive := true) FROM models),
walk(id, version_no, tree_no, node_no) AS (
    SELECT id, version_no, tree_no, 0 FROM (SELECT DISTINCT id FROM inputs), tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT id, version_no, tree_no, CASE WHEN coalesce(x <= threshold, missing_left) THEN left_no ELSE right_no END
    FROM walk JOIN tree_nodes USING (version_no, tree_no, node_no) JOIN inputs USING (id, feature)
),
reached AS (
    SELECT id, version_no, tree_no, leaf_value, intercept
    FROM walk JOIN tree_nodes USING (version_no, tree_no, node_no) JOIN models USING (version_no)
    WHERE feature IS NULL
),
tree_scores AS (
    SELECT id, version_no, 1 / (1 + exp(-(any_value(intercept) + sum(leaf_value)))) AS score FROM reached GROUP BY ALL
)
