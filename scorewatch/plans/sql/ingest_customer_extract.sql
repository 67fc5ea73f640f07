-- with: extract_headers, extract_rows
SELECT * EXCLUDE (line_no) FROM extract_rows
