-- with: customers, champion_cohort
WITH amounts AS (
    SELECT *, if(attribute = 'age', 20, 30) AS bins
    FROM (SELECT age::DOUBLE AS age, avg_casa_this_m FROM customers JOIN champion_cohort USING (customer_id))
    UNPIVOT (x FOR attribute IN (age, avg_casa_this_m))
),
ranges AS (
    SELECT attribute, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM amounts GROUP BY attribute, bins
),
layout AS (
    SELECT attribute, i::INT AS bin_no, lo + i * ((hi - lo) / bins) AS lower_edge,
        if(i = bins - 1, hi, lo + (i + 1) * ((hi - lo) / bins)) AS upper_edge
    FROM ranges, range(30) AS r(i) WHERE i < bins
)
SELECT attribute, bin_no, lower_edge, upper_edge,
    count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin_no = bins - 1)) AS customers
FROM layout JOIN amounts USING (attribute)
GROUP BY ALL
