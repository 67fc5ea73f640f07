models AS (SELECT * FROM model_registry WHERE model_name = 'card_uptake')
