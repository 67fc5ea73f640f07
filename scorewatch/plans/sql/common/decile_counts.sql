decile_counts AS (
    SELECT grp AS model_name, decile, (row_number() OVER so_far)::INT AS curve_position, total, positives, negatives,
        positives / total AS response_rate,
        positives / total / nullif(sum(positives) OVER whole / sum(total) OVER whole, 0) AS lift,
        (sum(total) OVER so_far)::BIGINT AS cum_total,
        (sum(positives) OVER so_far)::BIGINT AS cum_positives,
        (sum(negatives) OVER so_far)::BIGINT AS cum_negatives,
        sum(total) OVER so_far / sum(total) OVER whole AS cum_total_pct,
        sum(positives) OVER so_far / nullif(sum(positives) OVER whole, 0) AS cum_positives_pct,
        sum(negatives) OVER so_far / nullif(sum(negatives) OVER whole, 0) AS cum_negatives_pct
    FROM (
        SELECT grp, decile, count(*) AS total, sum(target)::BIGINT AS positives, sum(1 - target)::BIGINT AS negatives
        FROM decile_rows GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY grp), so_far AS (PARTITION BY grp ORDER BY decile DESC)
)
