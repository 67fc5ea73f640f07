SELECT model_name, version_no, stage AS stage_before,
    CASE WHEN version_no = candidate THEN 'Production' WHEN candidate IS NOT NULL AND stage = 'Production' THEN 'Archived'
        ELSE stage END AS stage_after,
    if(candidate IS NULL, 'no_unstaged_version', 'promoted') AS outcome
FROM model_registry
LEFT JOIN (SELECT model_name, max(version_no) AS candidate FROM model_registry WHERE stage = 'None' GROUP BY ALL) USING (model_name)
