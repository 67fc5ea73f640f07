"""Exact running totals, ranks and top-fraction selection for groups of any size.

An ordered window over a whole group sorts that group in a single task. To avoid this, the sort key is
range-partitioned into slices at its approximate quantiles. Cumulative sums are computed within each slice,
then offset using a small table of per-slice totals. Split points affect only load balancing, never results.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.columns import (
    aliased_columns,
    number,
    double_array_literal,
    over,
)
from scorewatch.session import materialize, create_local_df

SLICES_PER_PARTITION = 4
ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 16_384
TIE_SLICES_PER_QUANTILE = 4
# Up to this many rows, Spark's top-k (per-task heaps merged in a single task) is cheaper than ranking.
TOP_K_LIMIT = 100_000
CUTOFF_SKETCH_ACCURACY = 500

CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _split_points(cuts: Iterable[float]) -> list[float]:
    return sorted({-math.inf, 0.0, *cuts, math.inf})


def _assign_slices(rows: DataFrame, sort_expr: str, tie_break: str | None) -> DataFrame:
    """Add a ``_slice`` ID, non-decreasing in (sort_expr, tie_break) order, that buckets the rows evenly.

    Quantiles are computed across all groups, so a slice's overall size bounds its size in any one group.
    A skewed sort value that appears as multiple quantiles is split further by tie_break, in proportion to
    how often it appears. This limits the slice count to a few per quantile.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        max(SLICES_PER_PARTITION * num_partitions, rows.count() // ROWS_PER_SLICE),
        MAX_SLICES,
    )
    quantile_exprs = {"_position": f"double({sort_expr}) + 0D"} | (
        {"_tie": f"double({tie_break})"} if tie_break else {}
    )
    bucketed_df = rows.select("*", *aliased_columns(**quantile_exprs))
    quantiles = bucketed_df.approxQuantile(
        list(quantile_exprs),
        [i / num_slices for i in range(1, num_slices)],
        0.25 / num_slices,
    )

    skewed_counts = {
        value: count
        for value, count in Counter(quantiles[0]).items()
        if count > 1 and tie_break
    }
    splits = _split_points(
        [*quantiles[0], *(math.nextafter(value, math.inf) for value in skewed_counts)]
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_position", outputCol="_part"
    ).transform(bucketed_df)
    slice_expr = "bigint(_part)"
    if skewed_counts:
        bucketed_df = Bucketizer(
            splits=_split_points(quantiles[1]), inputCol="_tie", outputCol="_subpart"
        ).transform(bucketed_df)
        scale_factors = double_array_literal(
            min(
                TIE_SLICES_PER_QUANTILE
                * skewed_counts.get(lower_bound, 0)
                / num_slices,
                1,
            )
            for lower_bound in splits
        )
        slice_expr = f"bigint(_part) * {num_slices + 2} + bigint(_subpart * {scale_factors}[int(_part)])"
    return bucketed_df.select(*rows.columns, *aliased_columns(_slice=slice_expr))


def _slice_offsets(
    slice_totals_df: DataFrame, keys: Sequence[str], running: Sequence[str]
) -> DataFrame:
    """Compute each slice's offsets (sums over preceding slices) and group totals from per-slice sums."""
    offsets_df = slice_totals_df.selectExpr(
        *keys,
        "_slice",
        *(
            f"coalesce(sum(_sum_{c}) {over(keys, '_slice', PRECEDING_ROWS_FRAME)}, 0) AS _before_{c}"
            for c in running
        ),
        *(f"sum(_sum_{c}) {over(keys)} AS all_{c}" for c in running),
    )
    if keys:
        return offsets_df

    # A single group has at most a small multiple of MAX_SLICES slices, so its sums can be collected and broadcast.
    totals, offset_rows = [0] * len(running), []
    for slice_id, *slice_sums in sorted(slice_totals_df.collect()):
        offset_rows.append([slice_id, *totals])
        totals = [
            total + (slice_sum or 0)
            for total, slice_sum in zip(totals, slice_sums, strict=True)
        ]
    return F.broadcast(
        create_local_df(
            slice_totals_df.sparkSession,
            (row + totals for row in offset_rows),
            offsets_df.schema,
        )
    )


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    running: Sequence[str],
    *,
    descending: bool = False,
    tie_break: str | None = None,
) -> DataFrame:
    """For each column ``c`` in ``running``, add ``cum_<c>`` (the inclusive cumulative sum ordered by
    ``order_by``) and ``all_<c>`` (the group total), both partitioned by ``keys``.

    Keys must be non-null. ``order_by`` must be a finite number, and unique within each group unless the
    integer ``tie_break`` resolves ties.
    The input is read four times, so it should be a plain scan or materialized.
    """
    sort_expr = f"-{order_by}" if descending else order_by
    sliced_df = _assign_slices(rows, sort_expr, tie_break)
    partition_cols = [*keys, "_slice"]

    slice_totals_df = sliced_df.groupBy(*partition_cols).agg(
        *aliased_columns(**{f"_sum_{c}": f"sum({c})" for c in running})
    )
    cumulative_window = over(
        partition_cols,
        f"{sort_expr}, {tie_break}" if tie_break else sort_expr,
        CUMULATIVE_FRAME,
    )
    slice_cumsum_df = sliced_df.selectExpr(
        "*", *(f"sum({c}) {cumulative_window} AS _within_{c}" for c in running)
    )
    return slice_cumsum_df.join(
        _slice_offsets(slice_totals_df, keys, running), partition_cols
    ).selectExpr(
        *rows.columns,
        *(f"_before_{c} + _within_{c} AS cum_{c}" for c in running),
        *(f"all_{c}" for c in running),
    )


def ranked(
    rows: DataFrame,
    keys: Sequence[str],
    score: str,
    tie_break: str,
    running: Sequence[str] = (),
) -> DataFrame:
    """Add ``score_rank`` (1-based, by descending score, then ascending ``tie_break``) and ``all_rows``."""
    unit_count_df = rows.withColumn("rows", F.lit(1))
    totals_df = running_totals(
        unit_count_df,
        keys,
        score,
        ["rows", *running],
        descending=True,
        tie_break=tie_break,
    )
    return totals_df.drop("rows").withColumnRenamed("cum_rows", "score_rank")


def share_of(count_expr: str, share: float) -> str:
    """Build SQL for ``floor(count_expr * share)``, using integer arithmetic to avoid rounding errors."""
    fraction = Fraction(str(share))
    return f"({count_expr} * {fraction.numerator} div {fraction.denominator})"


def top_share_cutoff(score: str, share: float) -> str:
    """Build a SQL aggregate for a close lower bound on the scores in the top ``share`` of rows.

    The bound is an approximate quantile, lowered by twice the sketch's guaranteed rank error.
    """
    return f"percentile_approx({score}, {number(max(1 - share - 2 / CUTOFF_SKETCH_ACCURACY, 0))}, {CUTOFF_SKETCH_ACCURACY})"


def top_share(rows: DataFrame, score: str, tie_break: str, share: float) -> DataFrame:
    """Return exactly the ``floor(n * share)`` highest-scoring rows, with their ``score_rank``.

    Rows below the cutoff are filtered out before the shuffle. The input should be a plain scan or materialized.
    """
    top_count, cutoff = rows.selectExpr(
        share_of("count(*)", share), f"coalesce({top_share_cutoff(score, share)}, 0)"
    ).first()
    ranked_df = ranked(
        rows.filter(f"{score} >= {number(cutoff)}"), [], score, tie_break
    )
    return ranked_df.filter(f"score_rank <= {top_count}L").drop("all_rows")


def last_rows(rows: DataFrame, sort_keys: Sequence[str], count: int) -> DataFrame:
    """Return the last ``count`` rows by ``sort_keys``, integer expressions that together form a unique key."""
    if count <= TOP_K_LIMIT:
        return (
            rows.orderBy(*(F.expr(key).desc() for key in sort_keys)).limit(count)
            if count
            else rows.limit(0)
        )

    # For larger counts, find the boundary value of the first key; only rows tied at it need the remaining keys.
    key, *remaining_keys = sort_keys
    key_counts_df = materialize(
        rows.groupBy(*aliased_columns(key=key)).agg(*aliased_columns(n="count(*)"))
    )
    cumulative_counts_df = running_totals(
        key_counts_df, [], "key", ["n"], descending=True
    )
    boundary = cumulative_counts_df.filter(
        f"cum_n - n <= {count} AND cum_n > {count}"
    ).first()
    if boundary is None:
        return rows
    tied_df = last_rows(
        rows.filter(f"{key} = {boundary.key}L"),
        remaining_keys,
        count - (boundary.cum_n - boundary.n),
    )
    return rows.filter(f"{key} > {boundary.key}L").unionByName(tied_df)
