-- with: labelled_scores, separation
SELECT grp AS model_name, abs(pos_from_here / all_pos - neg_from_here / all_neg) AS ks,
    if(ks IS NULL, NULL, score) AS cut_score,
    if(ks IS NULL, NULL, pos_from_here / all_pos) AS cum_pos, if(ks IS NULL, NULL, neg_from_here / all_neg) AS cum_neg,
    if(ks IS NULL, NULL, pos_from_here + neg_from_here)::BIGINT AS rows_selected
FROM ranked_scores
QUALIFY row_number() OVER (PARTITION BY grp ORDER BY abs(pos_from_here * all_neg - neg_from_here * all_pos) DESC, score DESC) = 1
