"""Histograms and kernel density estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.columns import (
    finite_or_null,
    aliased_columns,
    number,
    double_array_literal,
    over,
    inline_rows,
    text,
)
from scorewatch.operators.distributions import paired_values
from scorewatch.operators.lookups import join_lookup
from scorewatch.session import materialize, create_local_df

GRID_POINTS = 200
# The grid extends this many bandwidths beyond the minimum and maximum values.
GRID_MARGIN = 3
# Values are binned into this many cells per bandwidth, which changes the density by far less than 1%.
CELLS_PER_BANDWIDTH = 32
# Kernel cutoff in bandwidths. Beyond it, even a trillion values contribute less than double-precision epsilon.
KERNEL_RADIUS = 12


def bucket_no(value: str, bounds: Sequence[float]) -> str:
    """Build an expression for the index of the first bound >= ``value``, or ``len(bounds)`` if there is none."""
    cases = " ".join(
        f"WHEN {value} <= {number(bound)} THEN {i}" for i, bound in enumerate(bounds)
    )
    return f"CASE {cases} ELSE {len(bounds)} END"


def cumulative_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], bounds_expr: str, max_bounds: int
) -> DataFrame:
    """Compute cumulative histograms from rows with ``value`` and ``bucket`` columns.

    ``bounds_expr`` is an array expression that may depend on the keys. An overflow bucket with a null upper
    bound is appended, and empty buckets are included.
    """
    counts = ", ".join(f"count_if(bucket <= {i})" for i in range(max_bounds + 1))
    histograms_df = bucketed_df.groupBy(*keys).agg(
        *aliased_columns(
            counts=f"array({counts})", value_count="count(*)", value_sum="sum(value)"
        )
    )
    return histograms_df.selectExpr(
        "*",
        f"posexplode(array_append({bounds_expr}, double(NULL))) AS (bucket_no, upper_bound)",
    ).selectExpr(
        *keys,
        "bucket_no",
        "upper_bound",
        "counts[bucket_no] AS cum_count",
        "value_count",
        "value_sum",
    )


def bucket_quantile(buckets: str, total_count: str, q: float) -> str:
    """Build an expression that interpolates a quantile within its bucket, or gives 0 for an empty histogram.

    ``buckets`` is an array of (le, count) structs with cumulative counts, sorted by ascending bound. If the
    quantile falls in the overflow bucket, the result is the highest finite bound.
    """
    rank = f"({number(q)} * {total_count})"
    index = (
        f"int(array_position(transform({buckets}, b -> b.count >= {rank}), true)) - 1"
    )
    bucket = f"get({buckets}, {index})"
    prev_bucket = f"get({buckets}, {index} - 1)"
    low = f"coalesce({prev_bucket}.le, 0D)"
    prev_count = f"coalesce({prev_bucket}.count, 0)"
    interpolated = f"{low} + try_divide(({bucket}.le - {low}) * ({rank} - {prev_count}), {bucket}.count - {prev_count})"
    return f"CASE WHEN {total_count} <= 0 THEN 0D WHEN {bucket}.le = double('inf') THEN {low} ELSE {interpolated} END"


def equal_width_histograms(df: DataFrame, bins_by_column: dict[str, int]) -> DataFrame:
    """Compute an equal-width histogram over each given column's finite values, including empty bins.

    Bins include their lower edge; only the last bin also includes its upper edge.
    """
    values_df = df.selectExpr(
        *(f"double({finite_or_null(name)}) AS {name}" for name in bins_by_column)
    )
    ranges = values_df.selectExpr(
        *(f"struct(min({name}), max({name})) AS {name}" for name in bins_by_column)
    ).first()

    edges_by_column = {}
    for name, num_bins in bins_by_column.items():
        low, high = ranges[name]
        if low is not None:
            low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
            edges_by_column[name] = [
                low + i * ((high - low) / num_bins) for i in range(num_bins)
            ] + [high]
    bins_df = create_local_df(
        df.sparkSession,
        [
            (name, i, edges[i], edges[i + 1], 0)
            for name, edges in edges_by_column.items()
            for i in range(bins_by_column[name])
        ],
        "attribute string, bin_no int, lower_edge double, upper_edge double, customers bigint",
    )
    if not edges_by_column:
        return bins_df

    bin_exprs = [
        {
            "attribute": text(name),
            "bin_no": " + ".join(f"int({name} >= {number(e)})" for e in edges[1:-1])
            or "0",
        }
        for name, edges in edges_by_column.items()
    ]
    binned_df = (
        values_df.selectExpr(inline_rows(*bin_exprs))
        .filter("bin_no IS NOT NULL")
        .selectExpr("*", "1L AS customers")
    )
    return (
        bins_df.unionByName(binned_df, allowMissingColumns=True)
        .groupBy("attribute", "bin_no")
        .agg(
            *aliased_columns(
                lower_edge="max(lower_edge)",
                upper_edge="max(upper_edge)",
                customers="sum(customers)",
            )
        )
    )


def paired_histograms(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    num_bins: int,
    max_categories: int,
) -> DataFrame:
    """Compute each feature's counts and proportions for both datasets, in equal-width bins over their combined range.

    Features with at most ``max_categories`` distinct values get one bin per value instead. An approximate distinct
    count identifies low-cardinality candidates, and exact distinct values are collected only for those.
    """
    values_df = paired_values(reference, current, features).selectExpr(
        "feature", "value + 0D AS value", "ref", "cur"
    )
    feature_stats = (
        values_df.groupBy("feature")
        .agg(F.min("value"), F.max("value"), F.approx_count_distinct("value"))
        .collect()
    )
    categorical_candidates = [
        name
        for name, *_, cardinality in feature_stats
        if cardinality <= 4 * max_categories
    ]
    candidates_df = values_df.filter(values_df.feature.isin(categorical_candidates))
    distinct_values = dict(
        candidates_df.groupBy("feature")
        .agg(F.sort_array(F.collect_set("value")))
        .collect()
    )

    edges = []
    for name, low, high, _ in feature_stats:
        if name in distinct_values and len(distinct_values[name]) <= max_categories:
            edges.append((name, distinct_values[name], distinct_values[name]))
        else:
            lower_edges = [low + i * ((high - low) / num_bins) for i in range(num_bins)]
            edges.append((name, lower_edges, [*lower_edges[1:], high]))
    # Safe to broadcast: the edges have one row per feature.
    edges = create_local_df(
        values_df.sparkSession,
        edges,
        "feature string, lower array<double>, upper array<double>",
    )
    bin_no = " + ".join(
        f"if(value >= get(lower, {i}), 1, 0)"
        for i in range(1, max(num_bins, max_categories))
    )
    grouped_by_bin = values_df.join(F.broadcast(edges), "feature").groupBy(
        "feature", *aliased_columns(bin_no=bin_no)
    )
    count_exprs = {"reference_count": "sum(ref)", "current_count": "sum(cur)"}
    bins_df = edges.selectExpr(
        "feature", "posexplode(lower) AS (bin_no, lower_edge)", "upper"
    )
    return (
        bins_df.join(
            grouped_by_bin.agg(*aliased_columns(**count_exprs)),
            ["feature", "bin_no"],
            "left",
        )
        .fillna(0, list(count_exprs))
        .selectExpr(
            "feature",
            "bin_no",
            "lower_edge",
            "upper[bin_no] AS upper_edge",
            *count_exprs,
            *(
                f"try_divide({c}, sum({c}) {over(['feature'])}) AS {c.replace('count', 'share')}"
                for c in count_exprs
            ),
        )
    )


def kernel_density(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth for each group with at least two distinct values.

    The finite values are first binned into narrow cells, and each cell contributes only to nearby grid points,
    so the number of kernel evaluations is bounded regardless of the row count.
    """
    stats_df = df.groupBy(*keys).agg(
        *aliased_columns(
            n="count(*)",
            bandwidth=f"stddev_samp({value_col}) * pow(count(*), -0.2D)",
            low=f"min({value_col})",
            high=f"max({value_col})",
        )
    )
    grids_df = materialize(
        stats_df.filter("high > low AND bandwidth > 0").selectExpr(
            *keys,
            "n",
            "bandwidth",
            f"low - {GRID_MARGIN} * bandwidth AS origin",
            f"(high + {GRID_MARGIN} * bandwidth - origin) / {GRID_POINTS - 1} AS step",
        )
    )
    cells_df = (
        join_lookup(df, grids_df, keys)
        .groupBy(
            *grids_df.columns,
            *aliased_columns(
                cell=f"floor(({value_col} - origin) / bandwidth * {CELLS_PER_BANDWIDTH})"
            ),
        )
        .agg(*aliased_columns(weight="count(*)", offset=f"avg({value_col} - origin)"))
    )
    first_point = f"greatest(int((offset - {KERNEL_RADIUS} * bandwidth) / step), 0)"
    last_point = (
        f"least(int((offset + {KERNEL_RADIUS} * bandwidth) / step), {GRID_POINTS - 1})"
    )
    kernel = "exp(-pow((point_no * step - offset) / bandwidth, 2) / 2) / sqrt(2 * pi())"
    contributions_df = cells_df.selectExpr(
        "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
    ).selectExpr(*grids_df.columns, "point_no", f"weight * {kernel} AS mass")
    grid_points_df = grids_df.selectExpr(
        "*", f"explode(sequence(0, {GRID_POINTS - 1})) AS point_no", "0D AS mass"
    )
    return (
        contributions_df.unionByName(grid_points_df)
        .groupBy(*grids_df.columns, "point_no")
        .agg(*aliased_columns(mass="sum(mass)"))
        .selectExpr(
            *keys,
            "point_no",
            "bandwidth",
            "origin + point_no * step AS grid_value",
            "mass / (n * bandwidth) AS density",
        )
    )


def fixed_buckets(
    df: DataFrame, keys: Sequence[str], bounds: Sequence[float]
) -> DataFrame:
    """Compute cumulative histograms of ``value``, which must be finite, using the same bounds for every group."""
    bucketed_df = df.selectExpr(
        *keys, "value", f"{bucket_no('value', bounds)} AS bucket"
    )
    return cumulative_buckets(
        bucketed_df, keys, double_array_literal(bounds), len(bounds)
    )
