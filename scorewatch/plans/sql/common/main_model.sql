models AS (
    SELECT * FROM model_registry WHERE model_name = 'card_uptake' AND stage = 'Production'
    ORDER BY version_no DESC LIMIT 1
)
