WITH sizes AS (
    SELECT split_name, count(*) AS row_count, count(*) FILTER (target IN (0, 1)) AS labelled_rows,
        count(*) FILTER (target = 1) AS positives, positives / nullif(labelled_rows, 0) AS target_rate
    FROM card_features GROUP BY split_name
)
SELECT *, coalesce(target_rate BETWEEN 0.01 AND 0.99, false) AS balanced,
    abs(target_rate - max(target_rate) FILTER (split_name = 'train') OVER ()) AS gap_to_train,
    coalesce(gap_to_train < 0.05, false) AS similar_to_train
FROM sizes
