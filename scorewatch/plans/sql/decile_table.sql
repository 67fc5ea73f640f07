-- with: labelled_scores, decile_rows, decile_counts
SELECT * FROM decile_counts
