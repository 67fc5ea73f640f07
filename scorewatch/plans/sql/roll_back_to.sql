WITH changed AS (
    SELECT model_name, version_no, run_id, stage AS stage_before,
        bool_or(model_name = 'card_uptake' AND version_no = 3) OVER () AS known,
        CASE WHEN NOT known OR model_name != 'card_uptake' THEN stage WHEN version_no = 3 THEN 'Production'
            WHEN stage = 'Production' THEN 'Archived' ELSE stage END AS stage_after
    FROM model_registry
)
SELECT * EXCLUDE (known),
    version_no IS NOT DISTINCT FROM max(version_no) FILTER (stage_after = 'Production') OVER (PARTITION BY model_name) AS is_serving,
    if(known, 'rolled_back', 'unknown_version') AS outcome
FROM changed
