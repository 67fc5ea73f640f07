-- with: feature_cells, checked_cells
SELECT min(customer_id) AS first_customer_id, count(*) AS copies, count(*) - 1 AS surplus,
    list_sort(list(DISTINCT split_name)) AS splits
FROM whole_rows GROUP BY content HAVING count(*) > 1
