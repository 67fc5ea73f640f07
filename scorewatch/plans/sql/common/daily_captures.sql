members AS (SELECT (received_at AT TIME ZONE 'UTC')::DATE AS grp, capture_id FROM captures),
comparisons AS (SELECT DISTINCT grp FROM members)
