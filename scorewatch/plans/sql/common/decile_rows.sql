-- The rows of labelled_scores with their decile. Edges are interpolated in whole numbers, scaled by 1e18.
sorted_scores AS (
    SELECT *, (score::DECIMAL(38, 18) * 1000000000000000000)::HUGEINT AS exact,
        row_number() OVER (PARTITION BY grp ORDER BY score) - 1 AS position, count(*) OVER (PARTITION BY grp) AS n
    FROM labelled_scores
),
edges AS (
    SELECT DISTINCT grp, 10 * exact + (i * (n - 1) % 10) * (coalesce(above, exact) - exact) AS tenfold
    FROM (SELECT *, lead(exact) OVER (PARTITION BY grp ORDER BY position) AS above FROM sorted_scores), range(11) AS q(i)
    WHERE position = i * (n - 1) // 10
),
decile_rows AS (
    SELECT s.*, greatest((SELECT count(*) FROM edges e WHERE e.grp = s.grp AND tenfold < 10 * s.exact) - 1, 0)::INT AS decile
    FROM sorted_scores s
)
