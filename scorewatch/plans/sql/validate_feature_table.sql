-- with: feature_names, feature_cells, checked_cells
SELECT *, coalesce(
        CASE check_name WHEN 'missing_rate' THEN observed <= 0.10 WHEN 'class_balance' THEN observed BETWEEN 0.01 AND 0.99
            ELSE observed = 0 END, false) AS passed
FROM (
    SELECT split_name, 'no_missing' AS check_name, column_name, (count(*) - count(v))::DOUBLE AS observed
    FROM checked_cells GROUP BY ALL
    UNION ALL SELECT split_name, 'missing_rate', column_name, avg((v IS NULL)::INT) FROM checked_cells GROUP BY ALL
    UNION ALL SELECT split_name, 'binary', column_name, count(*) FILTER (coalesce(v NOT IN (0, 1), column_name = 'target'))
    FROM checked_cells
    WHERE column_name = 'target' OR column_name IN (SELECT feature FROM feature_names WHERE is_binary) GROUP BY ALL
    UNION ALL SELECT split_name, 'age_range', column_name, count(*) FILTER (v < 18 OR v > 100)
    FROM checked_cells WHERE column_name = 'age' GROUP BY ALL
    UNION ALL SELECT split_name, 'non_negative', column_name, count(*) FILTER (v < 0)
    FROM checked_cells WHERE column_name IN ('age', 'tenure_to_bank', 'avg_loan_lmt', 'max_loan_lmt') GROUP BY ALL
    UNION ALL SELECT split_name, 'class_balance', 'target', avg(target) FROM card_features GROUP BY ALL
    UNION ALL SELECT split_name, 'duplicate_rows', '*', count(*) - count(DISTINCT content) FROM whole_rows GROUP BY ALL
)
