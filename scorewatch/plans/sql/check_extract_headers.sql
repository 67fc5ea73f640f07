-- with: extract_headers
SELECT file_name, len(header)::INT AS column_count,
    list_sort([name FOR name IN names IF name NOT IN header]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN header IF name NOT IN names])) AS extra_columns,
    len(missing_columns) + len(extra_columns) = 0 AS same_columns, header = names AS same_order, data_lines,
    same_order AND data_lines > 0 AS passed
FROM headers, required
