-- with: labelled_scores, separation
SELECT DISTINCT grp AS model_name, score AS threshold, pos_from_here::BIGINT AS true_positives,
    neg_from_here::BIGINT AS false_positives, pos_from_here / all_pos AS tpr, neg_from_here / all_neg AS fpr
FROM ranked_scores
