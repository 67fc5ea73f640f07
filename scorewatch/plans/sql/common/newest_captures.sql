comparisons AS (SELECT 0 AS grp),
members AS (SELECT 0 AS grp, capture_id FROM captures ORDER BY received_at DESC, capture_id DESC LIMIT 500)
