-- with: labelled_scores, separation
SELECT grp AS model_name, count(*) AS row_count, count(*) // 10 AS top_rows,
    count(*) FILTER (score_rank <= n // 10 AND target = 1) AS top_positives,
    min(score) FILTER (score_rank <= n // 10) AS cut_score, top_positives / nullif(top_rows, 0) AS top_rate,
    avg(target) AS overall_rate, top_rate / nullif(overall_rate, 0) AS lift10
FROM ranked_scores GROUP BY grp
