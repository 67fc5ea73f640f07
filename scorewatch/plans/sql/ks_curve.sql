-- with: labelled_scores, separation
SELECT id AS score_id, grp AS model_name, score, score_rank,
    sum(target) OVER so_far / all_pos AS cum_pos, sum(1 - target) OVER so_far / all_neg AS cum_neg
FROM ranked_scores WINDOW so_far AS (PARTITION BY grp ORDER BY score_rank)
