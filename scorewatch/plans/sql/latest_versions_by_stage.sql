SELECT model_name, stage, count(*) OVER (PARTITION BY model_name, stage) AS versions, version_no, run_id, created_at,
    stage = 'Production' AS is_serving
FROM model_registry
QUALIFY row_number() OVER (PARTITION BY model_name, stage ORDER BY version_no DESC) = 1
