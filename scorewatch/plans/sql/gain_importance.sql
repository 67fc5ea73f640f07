-- with: feature_names
SELECT *, importance / nullif(sum(importance) OVER (PARTITION BY model_name, version_no), 0) AS importance_share,
    (row_number() OVER (PARTITION BY model_name, version_no ORDER BY importance DESC, feature))::INT AS importance_rank
FROM (
    SELECT model_name, version_no, f.feature, count(*) FILTER (node.feature = f.feature) AS splits,
        sum(if(node.feature = f.feature, node.gain, 0)) AS importance
    FROM (SELECT model_name, version_no, unnest(nodes) AS node FROM model_registry), feature_names f
    GROUP BY ALL
)
