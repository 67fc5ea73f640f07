-- with: run_values
WITH serving AS (SELECT DISTINCT ON (model_name) * FROM versions WHERE stage = 'Production' ORDER BY version_no DESC),
earlier AS (
    SELECT DISTINCT ON (v.model_name) v.* FROM versions v JOIN serving s USING (model_name)
    WHERE v.stage = 'Archived' AND v.version_no < s.version_no ORDER BY v.version_no DESC
),
decided AS (
    SELECT v.*, e.version_no AS restored,
        CASE WHEN s.version_no IS NULL THEN 'no_production' WHEN e.version_no IS NULL THEN 'no_previous'
            WHEN s.valid_auc IS NULL OR e.valid_auc IS NULL THEN 'unknown'
            WHEN s.valid_auc >= e.valid_auc THEN 'accepted' ELSE 'rolled_back' END AS decision
    FROM versions v LEFT JOIN serving s USING (model_name) LEFT JOIN earlier e USING (model_name)
)
SELECT model_name, version_no, valid_auc, stage AS stage_before,
    CASE WHEN decision != 'rolled_back' THEN stage WHEN version_no = restored THEN 'Production'
        WHEN stage = 'Production' THEN 'Archived' ELSE stage END AS stage_after,
    decision
FROM decided
