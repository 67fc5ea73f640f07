-- with: customers, champion_cohort
SELECT * FROM champion_cohort JOIN customers USING (customer_id)
