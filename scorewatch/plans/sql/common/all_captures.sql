-- The captures in each comparison; here there is one, with all of them.
comparisons AS (SELECT 0 AS grp),
members AS (SELECT 0 AS grp, capture_id FROM captures)
