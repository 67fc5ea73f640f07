WITH closings AS (
    SELECT customer_id, (posted_at AT TIME ZONE 'UTC')::DATE AS day, balance_after
    FROM account_postings
    WHERE customer_id IS NOT NULL AND isfinite(balance_after)
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY posted_at DESC, posting_id DESC) = 1
),
calendar AS (
    SELECT customer_id, as_of_date, unnest(generate_series(as_of_date - 400, as_of_date, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT customer_id FROM closings),
        (SELECT (max(posted_at) AT TIME ZONE 'UTC')::DATE AS as_of_date FROM account_postings)
)
SELECT customer_id, as_of_date,
    avg(balance_after) FILTER (day >= date_trunc('month', as_of_date)) AS avg_casa_this_m,
    avg(balance_after) FILTER (day >= date_trunc('month', as_of_date) - INTERVAL 5 MONTHS) AS avg_bal_amt_6mtd_fcy_casa,
    avg(balance_after) FILTER (day >= date_trunc('year', as_of_date)) AS avg_bal_amt_ytd_fcy_casa
FROM calendar ASOF JOIN closings USING (customer_id, day)
GROUP BY ALL
