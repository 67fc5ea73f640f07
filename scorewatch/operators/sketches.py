"""Low-cost approximate metrics for very large tables, with documented error bounds.

Every row contributes, but tasks shuffle fixed-size sketches instead of rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorewatch.functions.columns import (
    aliased_columns,
    number,
    double_array_literal,
    over,
    string_array_literal,
)
from scorewatch.operators.distributions import (
    QUARTILES,
    SIDES,
    compare,
    feature_values,
    fill_missing_features,
)
from scorewatch.operators.drift import DISTANCE_LIMIT, NORMED_AREA
from scorewatch.operators.lookups import names_to_dataframe
from scorewatch.operators.ordering import CUMULATIVE_FRAME
from scorewatch.schema import FEATURES, NUMERIC_FEATURES

# Distributions are approximated by evenly spaced quantiles with a relative rank error of 1 / PERCENTILE_ACCURACY.
# The CDF error is then at most 1 / (2 * NUM_QUANTILES) + 1 / PERCENTILE_ACCURACY = 0.0007.
NUM_QUANTILES = 1000
PERCENTILE_ACCURACY = 5000
# HyperLogLog with 2 ** 15 registers estimates distinct counts with a standard error of 0.6%.
HLL_PRECISION_BITS = 15
# Distances are computed on sorted runs that keep the values at this many ranks and bin the rest.
NUM_RANK_MARKERS = 2100


def _approx_quantiles_expr(value: str) -> str:
    return f"percentile_approx({value}, {double_array_literal((i + 0.5) / NUM_QUANTILES for i in range(NUM_QUANTILES))}, {PERCENTILE_ACCURACY})"


def _quantiles_to_cdfs(
    sketches: DataFrame, keys: Sequence[str], quantiles_a: str, quantiles_b: str
) -> DataFrame:
    """Convert two quantile arrays to CDFs over a shared grid of at most 2 * NUM_QUANTILES values."""
    points = sketches.selectExpr(
        *keys, f"posexplode(concat({quantiles_a}, {quantiles_b})) AS (i, value)"
    )
    point_masses = points.groupBy(*keys, "value").agg(
        *aliased_columns(
            a=f"count_if(i < {NUM_QUANTILES}) / {NUM_QUANTILES}",
            b=f"count_if(i >= {NUM_QUANTILES}) / {NUM_QUANTILES}",
        )
    )
    cumulative_window = over(keys, "value", CUMULATIVE_FRAME)
    return point_masses.selectExpr(
        "*",
        f"sum(a) {cumulative_window} AS cum_a",
        f"sum(b) {cumulative_window} AS cum_b",
    )


def approx_auc_ks(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate AUC and KS of labelled scores in one scan, each within 0.0015 of the exact value even with ties."""
    class_sketches = scores.groupBy(*keys, "target").agg(
        *aliased_columns(n="count(*)", points=_approx_quantiles_expr("score"))
    )
    sketches = class_sketches.groupBy(*keys).agg(
        *aliased_columns(
            positives="sum(n * target)",
            negatives="sum(n * (1 - target))",
            takers="any_value(if(target = 1, points, NULL), true)",
            others="any_value(if(target = 0, points, NULL), true)",
        )
    )
    group_keys = [*keys, "positives", "negatives"]
    has_both_classes = "positives > 0 AND negatives > 0"
    cdfs = _quantiles_to_cdfs(
        sketches, group_keys, "coalesce(takers, others)", "coalesce(others, takers)"
    )
    return cdfs.groupBy(*group_keys).agg(
        *aliased_columns(
            auc=f"if({has_both_classes}, greatest(least(sum(a * (cum_b - b / 2)), 1D), 0D), NULL)",
            ks=f"if({has_both_classes}, least(max(abs(cum_a - cum_b)), 1D), NULL)",
        )
    )


def approx_summaries(
    reference: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute exact count, min and max, plus approximate quartiles and distinct count, per origin and feature."""
    reference_values, current_values = (
        feature_values(df, features).selectExpr(
            f"'{origin}' AS origin", "feature", "value + 0D AS value"
        )
        for origin, df in zip(SIDES.values(), (reference, current), strict=True)
    )
    sketches = (
        reference_values.union(current_values)
        .groupBy("origin", "feature")
        .agg(
            *aliased_columns(
                value_count="count(*)",
                min_value="min(value)",
                max_value="max(value)",
                distinct_values=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {HLL_PRECISION_BITS}))",
                quartiles=f"percentile_approx(value, {double_array_literal(QUARTILES.values())}, {PERCENTILE_ACCURACY})",
            )
        )
    )
    origin_feature_grid = names_to_dataframe(
        reference.sparkSession, features
    ).selectExpr(
        f"explode({string_array_literal(SIDES.values())}) AS origin", "feature"
    )
    quartiles = (f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES))
    summaries = fill_missing_features(
        sketches, origin_feature_grid, ["value_count", "distinct_values"]
    )
    return summaries.selectExpr(*sketches.columns[:-1], *quartiles)


def approx_distances(
    reference: DataFrame, current: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Estimate the KS statistic and normed Wasserstein distance from binned values to reduce shuffle size.

    KS is within pi / NUM_RANK_MARKERS = 0.0015 of the exact value. Each bin preserves its mean, so the area
    between the CDFs changes only within the bins where they cross.
    """
    return compare(reference, current, features, NUM_RANK_MARKERS).selectExpr(
        "feature",
        "reference_count",
        "current_count",
        "largest_gap AS ks_statistic",
        f"{NORMED_AREA} AS normed_distance",
        f"{NORMED_AREA} >= {number(DISTANCE_LIMIT)} AS drifted",
    )
