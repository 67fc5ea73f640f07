-- with: extract_headers, extract_rows, customers
SELECT customer_id, if(customer_id IN (SELECT customer_id FROM customers), 'updated', 'inserted') AS change_kind,
    file_name AS source_file, * EXCLUDE (line_id, file_name, line_no, reject_reason, customer_id)
FROM extract_rows
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1
UNION ALL
SELECT customer_id, 'kept', NULL, * EXCLUDE (customer_id)
FROM customers ANTI JOIN extract_rows USING (customer_id)
