-- with: labelled_scores, separation
SELECT grp AS model_name, positives, negatives, auc FROM separation
