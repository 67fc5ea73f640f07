WITH usable AS (
    SELECT DISTINCT posting_id, customer_id, date_trunc('month', posted_at AT TIME ZONE 'UTC')::DATE AS month_start,
        upper(trim(direction, ' ')) AS side, amount
    FROM account_postings
    WHERE customer_id IS NOT NULL AND isfinite(amount) AND side IN ('CR', 'DR')
)
SELECT m.customer_id, m.month_start, count(*) FILTER (u.month_start = m.month_start) AS postings,
    sum(if(side = 'CR' AND u.month_start = m.month_start, amount, 0)) AS cr_amt_mtd_fcy_casa,
    sum(if(side = 'DR' AND u.month_start = m.month_start, amount, 0)) AS dr_amt_mtd_fcy_casa,
    sum(if(side = 'CR', amount, 0)) AS cr_amt_qtd_fcy_casa,
    sum(if(side = 'DR', amount, 0)) AS dr_amt_qtd_fcy_casa
FROM (SELECT DISTINCT customer_id, month_start FROM usable) m
JOIN usable u ON u.customer_id = m.customer_id AND u.month_start BETWEEN date_trunc('quarter', m.month_start) AND m.month_start
GROUP BY m.customer_id, m.month_start
