-- Each raw customer once, with only finite amounts.
customers AS (
    SELECT DISTINCT customer_id, age, gender,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (customer_id, age, gender, target)))
            THEN COLUMNS(* EXCLUDE (customer_id, age, gender, target)) END,
        target
    FROM card_customers
)
