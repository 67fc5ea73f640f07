-- AUC (by mean ranks), KS and lift of each grp in labelled_scores; ties in the top tenth go by id.
ranked_scores AS (
    SELECT *,
        row_number() OVER (PARTITION BY grp ORDER BY score DESC, id) AS score_rank,
        rank() OVER (PARTITION BY grp ORDER BY score) + (count(*) OVER (PARTITION BY grp, score) - 1) / 2 AS mean_rank,
        sum(target) OVER (PARTITION BY grp ORDER BY score DESC) AS pos_from_here,
        sum(1 - target) OVER (PARTITION BY grp ORDER BY score DESC) AS neg_from_here,
        count(*) OVER (PARTITION BY grp) AS n,
        nullif(sum(target) OVER (PARTITION BY grp), 0) AS all_pos,
        nullif(sum(1 - target) OVER (PARTITION BY grp), 0) AS all_neg
    FROM labelled_scores
),
separation AS (
    SELECT grp, count(*) AS row_count, sum(target)::BIGINT AS positives, sum(1 - target)::BIGINT AS negatives,
        avg(target) AS target_rate,
        (sum(mean_rank * target) - max(all_pos * (all_pos + 1)) / 2) / max(all_pos * all_neg) AS auc,
        max(abs(pos_from_here / all_pos - neg_from_here / all_neg)) AS ks,
        avg(target) FILTER (score_rank <= n // 10) / nullif(avg(target), 0) AS lift10
    FROM ranked_scores
    GROUP BY grp
)
