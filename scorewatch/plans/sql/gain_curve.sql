-- with: labelled_scores, decile_rows, decile_counts
SELECT model_name, curve_position, cum_total_pct AS share_contacted, cum_positives_pct AS share_of_takers, lift,
    cum_positives_pct / cum_total_pct AS cum_lift
FROM decile_counts
