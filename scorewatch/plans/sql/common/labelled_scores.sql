labelled_scores AS (
    SELECT model_name AS grp, score_id AS id, score, target
    FROM model_scores
    WHERE isfinite(score) AND target IN (0, 1)
)
