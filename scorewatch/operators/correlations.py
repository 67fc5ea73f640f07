"""Pairwise-complete Pearson correlations: each pair uses only the rows where both values are finite."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewatch.batches import to_numpy_arrays, rebatch
from scorewatch.functions.columns import aliased_columns, over, string_array_literal
from scorewatch.operators.features import finite_features
from scorewatch.schema import FEATURES, IS_LABELLED
from scorewatch.session import create_local_df

BATCH_ROWS = 2**16

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "low_a",
    "high_a",
    "low_b",
    "high_b",
)
_PARTIALS_SCHEMA = f"a int, b int, {', '.join(f'{name} double' for name in _MOMENTS)}"


def _clamp_correlation(correlation: str, varies: str) -> str:
    """Return SQL that clamps the correlation to [-1, 1] against rounding error, or is null if either side is constant."""
    return f"if({varies}, if(abs({correlation}) > 1, sign({correlation}), {correlation}), NULL)"


def _pairwise_min(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    """For each pair (a, b), return the minimum of a where b is also present. This is usually a's overall minimum."""
    filled = np.where(present, values, np.inf)
    mins = np.repeat(filled.min(axis=1, keepdims=True), len(values), axis=1)
    for a, b in np.argwhere(~present[:, filled.argmin(axis=1)].T):
        mins[a, b] = filled[a].min(where=present[b], initial=np.inf)
    return mins


def _batch_moments(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Compute statistics for all column pairs (a, b) using matrix products.

    Returns the count, a's mean and centered sum of squares, the centered sum of cross products, and a's min and max.
    Values are centered on their medians first for numerical stability.
    """
    values = np.array(to_numpy_arrays(batch.columns))
    present = ~np.isnan(values)
    medians = np.array(
        [
            [np.median(x[mask]) if mask.any() else 0.0]
            for x, mask in zip(values, present, strict=True)
        ]
    )
    weights = present.astype(float)
    centered = np.where(present, values - medians, 0.0)
    n = weights @ weights.T
    sums = centered @ weights.T
    offsets = sums / np.maximum(n, 1)
    means = medians + offsets
    sum_squares = centered**2 @ weights.T - sums * offsets
    sum_products = centered @ centered.T - sums * offsets.T
    return (
        n,
        means,
        sum_squares,
        sum_products,
        _pairwise_min(values, present),
        -_pairwise_min(-values, present),
    )


def _merge_moments(
    first: tuple[np.ndarray, ...], second: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    (n1, n2), (means1, means2), sum_squares, sum_products, mins, maxs = zip(
        first, second, strict=True
    )
    weight = n2 / np.maximum(n1 + n2, 1)
    delta = np.where(n1 * n2 > 0, means2 - means1, 0.0)
    return (
        n1 + n2,
        np.where(n1 > 0, means1 + weight * delta, means2),
        sum(sum_squares) + n1 * weight * delta**2,
        sum(sum_products) + n1 * weight * delta * delta.T,
        np.minimum(*mins),
        np.maximum(*maxs),
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row of moments and ranges per column pair."""
    moments = map(_batch_moments, rebatch(batches, BATCH_ROWS))
    if (first := next(moments, None)) is not None:
        n, means, sum_squares, sum_products, mins, maxs = reduce(
            _merge_moments, moments, first
        )
        a, b = np.triu_indices(len(n))
        matrices = (
            n,
            means,
            means.T,
            sum_squares,
            sum_squares.T,
            sum_products,
            mins,
            maxs,
            mins.T,
            maxs.T,
        )
        columns = [
            a.astype(np.int32),
            b.astype(np.int32),
            *(matrix[a, b] for matrix in matrices),
        ]
        yield pa.record_batch(columns, names=["a", "b", *_MOMENTS])


def correlation_matrix(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the correlation of every ordered feature pair, or null if either is constant over the pair's rows.

    Uses a single scan. Each task pre-aggregates its rows to per-pair moments, and only those are shuffled and merged.
    """
    partials_df = rows.selectExpr(*finite_features(features)).mapInArrow(
        _pair_moments, _PARTIALS_SCHEMA
    )
    pairs = zip(
        *(index.tolist() for index in np.triu_indices(len(features))), strict=True
    )
    all_pairs_df = create_local_df(rows.sparkSession, pairs, "a int, b int")
    pair_window = over(["a", "b"])
    mean_shifts = (
        f"mean_{x} - try_divide(sum(n * mean_{x}) {pair_window}, sum(n) {pair_window}) AS shift_{x}"
        for x in "ab"
    )
    merged_df = (
        partials_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .selectExpr("*", *mean_shifts)
        .groupBy("a", "b")
        .agg(
            *aliased_columns(
                pair_count="bigint(coalesce(sum(n), 0))",
                products="sum(products + n * shift_a * shift_b)",
                spreads=" * ".join(
                    f"sqrt(sum(squares_{x} + n * shift_{x} * shift_{x}))" for x in "ab"
                ),
                varies="min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
            )
        )
    )
    names = string_array_literal(features)
    return merged_df.selectExpr(
        "inline(array_distinct(array(struct(a AS x, b AS y), struct(b AS x, a AS y))))",
        "pair_count",
        f"{_clamp_correlation('if(a = b, 1D, try_divide(products, spreads))', 'varies')} AS correlation",
    ).selectExpr(
        f"{names}[x] AS feature_a",
        f"{names}[y] AS feature_b",
        "pair_count",
        "correlation",
    )


def correlations_with_target(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each feature's correlation with the target over the labelled rows of each group."""
    pairs_df = (
        rows.selectExpr(
            *keys,
            f"double(if({IS_LABELLED}, target, NULL)) AS outcome",
            *finite_features(),
        )
        .unpivot([*keys, "outcome"], list(FEATURES), "feature", "value")
        .selectExpr(
            *keys,
            "feature",
            "if(outcome IS NULL, NULL, value) AS x",
            "if(value IS NULL, NULL, outcome) AS y",
        )
    )
    correlation = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    varies = "min(x) < max(x) AND min(y) < max(y)"
    return pairs_df.groupBy(*keys, "feature").agg(
        *aliased_columns(
            pair_count="count(x)", correlation=_clamp_correlation(correlation, varies)
        )
    )
