-- with: champion_cohort
SELECT attribute, category, count(*) AS customers, count(*) / (SELECT count(*) FROM champion_cohort) AS share
FROM (
    SELECT CASE gender WHEN '0' THEN 'Female' WHEN '1' THEN 'Male' ELSE gender END AS gender,
        len([x FOR x IN [max_loan_dsbr_amt, avg_loan_lmt] IF x > 0 AND NOT isnan(x)])::VARCHAR AS active_loans
    FROM (SELECT DISTINCT * FROM card_customers) JOIN champion_cohort USING (customer_id)
) UNPIVOT (category FOR attribute IN (gender, active_loans))
GROUP BY attribute, category
