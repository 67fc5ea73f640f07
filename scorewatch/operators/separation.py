"""Exact binary classification metrics: AUC, KS, lift and their curves.

Unless noted otherwise, functions expect a finite ``score`` and a ``target`` of 0 or 1, and evaluate each group of
``keys`` independently. Tied scores are grouped or ordered by ``tie_break``, so results do not depend on row order.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from scorewatch.functions.columns import (
    is_true,
    is_finite,
    aliased_columns,
    number,
    over,
)
from scorewatch.operators.lookups import join_lookup
from scorewatch.operators.ordering import (
    top_share_cutoff,
    ranked,
    running_totals,
    share_of,
)
from scorewatch.operators.slices import ArrayTransform, Slice, measure_slices
from scorewatch.schema import DECISION_THRESHOLD, IS_LABELLED
from scorewatch.session import materialize

TOP_SHARE = 0.1
# Thresholds that a model must exceed to be accepted.
TARGETS = {"auc": 0.75, "ks": 0.35, "lift10": 2.0}

# The product of two counts overflows bigint at a few billion rows, so use decimals.
_WIDE_DECIMAL = "decimal(19, 0)"
_KS_GAP = f"abs(cast(cum_pos AS {_WIDE_DECIMAL}) * all_neg - cast(cum_neg AS {_WIDE_DECIMAL}) * all_pos)"
_PAIR_COUNT = "(double(sum(pos)) * sum(neg))"
# Twice the Mann-Whitney U statistic: the number of concordant positive-negative pairs, with ties counted as half.
_DOUBLED_U_STATISTIC = f"sum(cast(neg AS {_WIDE_DECIMAL}) * (2 * cum_pos - pos))"
AUC = f"try_divide(double({_DOUBLED_U_STATISTIC}), 2 * {_PAIR_COUNT})"
KS = f"try_divide(double(max({_KS_GAP})), {_PAIR_COUNT})"


def filter_labelled(scores: DataFrame) -> DataFrame:
    """Return the rows with a finite score and a known label."""
    return scores.filter(f"{is_finite('score')} AND {IS_LABELLED}")


def score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positives (``pos``) and negatives (``neg``) per distinct score and materialize the result."""
    counts = aliased_columns(pos="count_if(target = 1)", neg="count_if(target = 0)")
    return materialize(scores.groupBy(*keys, "score").agg(*counts))


def cumulative_score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct score, with positive and negative counts at it, at or above it, and overall."""
    return running_totals(
        score_counts(scores, keys), keys, "score", ["pos", "neg"], descending=True
    )


def auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the area under the ROC curve, or null if either class is absent."""
    aggs = aliased_columns(positives="sum(pos)", negatives="sum(neg)", auc=AUC)
    return cumulative_score_counts(scores, keys).groupBy(*keys).agg(*aggs)


def _slice_auc_partials(piece: Slice) -> Iterator[dict]:
    negatives = piece.tallies[0]
    positives = piece.tallies[1]
    ranks = negatives.ranks()
    doubled_negatives_below = sum(
        ranks[negatives.values.searchsorted(positives.values, side)]
        for side in ("left", "right")
    )
    # Use Python integers to avoid overflow.
    doubled_u = (
        positives.counts.astype(object) @ doubled_negatives_below.astype(object)
        if len(doubled_negatives_below)
        else 0
    )
    yield {
        "pos": positives.counts.sum(),
        "neg": negatives.counts.sum(),
        "half_wins": doubled_u,
    }


def auc_by_position(
    rows: DataFrame, num_scores: int, score: ArrayTransform | None = None
) -> DataFrame:
    """Compute the ``auc`` for each zero-based ``position`` of the ``scores`` array column.

    All positions share a denominator, so the integer ``half_wins`` (twice the U statistic) compares AUCs exactly.
    If ``score`` is given, it derives the scores in batches from an ``inputs`` array column instead.
    """
    source = rows.select(
        *aliased_columns(
            owner="bigint(target)", features="inputs" if score else "scores"
        )
    )
    schema = "pos bigint, neg bigint, half_wins decimal(28, 0)"
    partials = measure_slices(
        [source],
        [str(position) for position in range(num_scores)],
        _slice_auc_partials,
        schema,
        derive=score,
    )
    aggs = aliased_columns(
        half_wins="sum(half_wins)",
        auc=f"try_divide(double(sum(half_wins)), 2 * {_PAIR_COUNT})",
    )
    return partials.groupBy(*aliased_columns(position="int(feature)")).agg(*aggs)


def ks_cutoff(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the KS statistic and the highest score threshold that attains it."""
    point_expr = f"struct({_KS_GAP} AS gap, score, cum_pos, cum_neg, all_pos, all_neg)"
    cum_counts = cumulative_score_counts(scores, keys)
    best_cutoffs = cum_counts.groupBy(*keys).agg(
        *aliased_columns(
            best=f"max(if(all_pos > 0 AND all_neg > 0, {point_expr}, NULL))"
        )
    )
    return best_cutoffs.select(
        *keys,
        *aliased_columns(
            ks="double(best.gap) / (double(best.all_pos) * best.all_neg)",
            cut_score="best.score",
            cum_pos="best.cum_pos / best.all_pos",
            cum_neg="best.cum_neg / best.all_neg",
            rows_selected="best.cum_pos + best.cum_neg",
        ),
    )


def roc_points(
    scores: DataFrame, keys: Sequence[str], cum_counts: DataFrame | None = None
) -> DataFrame:
    """Return one ROC curve point per distinct score. Pass ``cum_counts`` to reuse ``cumulative_score_counts``."""
    return (
        cumulative_score_counts(scores, keys) if cum_counts is None else cum_counts
    ).select(
        *keys,
        *aliased_columns(
            threshold="score",
            true_positives="cum_pos",
            false_positives="cum_neg",
            tpr="try_divide(cum_pos, all_pos)",
            fpr="try_divide(cum_neg, all_neg)",
        ),
    )


def _rank_outcomes(scores: DataFrame, keys: Sequence[str], tie_break: str) -> DataFrame:
    outcomes = scores.selectExpr(*keys, tie_break, "score", "target AS pos")
    return ranked(outcomes, keys, "score", tie_break, ["pos"])


def ks_points(scores: DataFrame, keys: Sequence[str], tie_break: str) -> DataFrame:
    """Return each row's rank by descending score and the cumulative share of each class up to that rank."""
    return _rank_outcomes(scores, keys, tie_break).selectExpr(
        tie_break,
        *keys,
        "score",
        "score_rank",
        "try_divide(cum_pos, all_pos) AS cum_pos",
        "try_divide(score_rank - cum_pos, all_rows - all_pos) AS cum_neg",
    )


def top_lift(
    scores: DataFrame, keys: Sequence[str], tie_break: str, share: float = TOP_SHARE
) -> DataFrame:
    """Compute lift: the target rate of the top-scoring ``share`` of rows divided by the overall rate.

    Rows that cannot be in the top share are filtered out before ranking.
    """
    overall_aggs = aliased_columns(
        row_count="count(*)",
        overall_rate="avg(target)",
        floor=top_share_cutoff("score", share),
    )
    outcomes = scores.select(*keys, tie_break, "score", "target")
    candidates = join_lookup(
        outcomes, outcomes.groupBy(*keys).agg(*overall_aggs), keys
    ).filter("score >= floor")
    in_top_share = f"score_rank <= {share_of('row_count', share)}"
    top_aggs = aliased_columns(
        top_rows=f"count_if({in_top_share})",
        top_positives=f"count_if({in_top_share} AND target = 1)",
        cut_score=f"min(if({in_top_share}, score, NULL))",
    )
    return (
        ranked(materialize(candidates), keys, "score", tie_break)
        .groupBy(*keys, "row_count", "overall_rate")
        .agg(*top_aggs)
        .selectExpr(
            *keys,
            "row_count",
            "top_rows",
            "top_positives",
            "cut_score",
            "try_divide(top_positives, top_rows) AS top_rate",
            "overall_rate",
            "try_divide(top_rate, overall_rate) AS lift10",
        )
    )


def model_quality(
    scores: DataFrame,
    keys: Sequence[str],
    tie_break: str,
    cum_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``row_count``, ``target_rate``, ``auc``, ``ks`` and ``lift10`` from ``cumulative_score_counts``.

    Individual rows are rescanned only when the top-decile cutoff splits a tie containing both classes.
    """
    remaining_slots = f"({share_of('(all_pos + all_neg)', TOP_SHARE)} - (cum_pos - pos) - (cum_neg - neg))"
    needs_tie_break = f"{remaining_slots} > 0 AND {remaining_slots} < pos + neg AND pos > 0 AND neg > 0"
    aggs = aliased_columns(
        row_count="sum(pos + neg)",
        target_rate="sum(pos) / sum(pos + neg)",
        auc=AUC,
        ks=KS,
        top_pos=f"sum(if({remaining_slots} <= 0 OR {needs_tie_break}, 0, least(pos, {remaining_slots})))",
        cut_score=f"max(if({needs_tie_break}, score, NULL))",
        room=f"max(if({needs_tie_break}, {remaining_slots}, NULL))",
    )
    metrics = materialize(
        (cumulative_score_counts(scores, keys) if cum_counts is None else cum_counts)
        .groupBy(*keys)
        .agg(*aggs)
    )

    tied_cutoffs = metrics.filter("room IS NOT NULL").selectExpr(
        *keys, "cut_score AS score", "room"
    )
    top_pos = "top_pos"
    if not tied_cutoffs.isEmpty():
        tied_rows = materialize(
            join_lookup(
                scores.select(*keys, "score", tie_break, "target"),
                tied_cutoffs,
                [*keys, "score"],
            )
        )
        top_tied_rows = ranked(tied_rows, keys, "score", tie_break).filter(
            "score_rank <= room"
        )
        metrics = metrics.join(
            top_tied_rows.groupBy(*keys).agg(*aliased_columns(tied_pos="sum(target)")),
            list(keys),
            "left",
        )
        top_pos = "top_pos + coalesce(tied_pos, 0)"
    lift = f"try_divide(try_divide({top_pos}, {share_of('row_count', TOP_SHARE)}), target_rate)"
    return metrics.select(
        *keys, "row_count", "target_rate", "auc", "ks", *aliased_columns(lift10=lift)
    )


def meets_targets(**columns: str) -> str:
    """Build a predicate checking that all the given metric columns exceed their acceptance thresholds."""
    return is_true(
        " AND ".join(
            f"{column} > {number(TARGETS[name])}" for name, column in columns.items()
        )
    )


def build_leaderboard(metrics: DataFrame, tie_order: str) -> DataFrame:
    """Add ``auc_rank`` and ``meets_targets`` to a table with one row per model."""
    return metrics.selectExpr(
        "*",
        f"row_number() {over([], f'auc DESC NULLS LAST, {tie_order}')} AS auc_rank",
        f"{meets_targets(auc='auc', ks='ks', lift10='lift10')} AS meets_targets",
    )


def decision_summary(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize row counts, mean and max score, and positive predictions. Accepts unscored and unlabelled rows."""
    cleaned_scores = scores.selectExpr(
        *keys, f"if({is_finite('score')}, score, NULL) AS score"
    )
    predicted_positives = f"count_if(score >= {number(DECISION_THRESHOLD)})"
    return cleaned_scores.groupBy(*keys).agg(
        *aliased_columns(
            row_count="count(*)",
            scored_rows="count(score)",
            mean_score="avg(score)",
            max_score="max(score)",
            will_open=predicted_positives,
            will_open_share=f"try_divide({predicted_positives}, count(score))",
        )
    )
