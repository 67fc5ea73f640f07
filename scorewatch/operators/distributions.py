"""Exact comparison of feature distributions between the reference and current traffic.

Each slice of a feature's sorted values produces partial aggregates for every summary statistic and distance,
which Spark then merges. Traffic groups, such as days, share one copy of the reference: a group's CDF is
constant between its own values, so the reference is only evaluated at those values and at the few points
where the two CDFs cross. Cost scales with the sum of the reference and traffic sizes, not their product.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.columns import (
    is_finite,
    aliased_columns,
    over,
    inline_rows,
    text,
)
from scorewatch.operators.lookups import names_to_dataframe
from scorewatch.operators.slices import (
    Slice,
    Tally,
    measure_slices,
    to_slice_source,
    presort_features,
)
from scorewatch.schema import FEATURES, to_ddl, has_feature_map
from scorewatch.session import materialize

SIDES = {"ref": "reference", "cur": "current"}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Sentinel group ID for the reference. Traffic group IDs are 32-bit ints, so they cannot collide with it.
_REFERENCE_GROUP_ID = -(2**32)
# Quartiles are interpolated between the values at the floor and ceiling of their fractional rank.
_RANK_ROUNDING = {"below": math.floor, "above": math.ceil}
_SUMMARY_PARTS = {
    **dict.fromkeys(("count", "distinct"), "bigint"),
    **dict.fromkeys(("sum", "squares", "min", "max"), "double"),
    **{
        f"{quartile}_{neighbour}": "double"
        for quartile in QUARTILES
        for neighbour in _RANK_ROUNDING
    },
}
_SUMMED_PARTS = {
    **dict.fromkeys(("unseen_values", "ref_at_top", "cur_at_top"), "bigint"),
    **dict.fromkeys(("area", "divergence", "chi_square"), "double"),
}
_PART_TYPES = {
    "owner": "int",
    **{
        f"{side}_{name}": data_type
        for side in SIDES
        for name, data_type in _SUMMARY_PARTS.items()
    },
    **_SUMMED_PARTS,
    "largest_gap": "double",
}


def feature_values(
    df: DataFrame, features: Sequence[str] = FEATURES, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to one row per finite value, with columns ``keys``, ``feature`` and ``value``."""
    if has_feature_map(df):
        long_df = df.selectExpr(*keys, "explode(features) AS (feature, value)")
        long_df = long_df.filter(F.col("feature").isin(*features))
    else:
        wide_df = df.selectExpr(
            *keys, *(f"double({name}) AS {name}" for name in features)
        )
        long_df = wide_df.unpivot(list(keys), list(features), "feature", "value")
    return long_df.filter(is_finite("value"))


def paired_values(
    reference: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Union the finite values of both datasets, with 0/1 columns ``ref`` and ``cur`` indicating the source."""
    ref_values_df = feature_values(reference, features).selectExpr(
        "*", "1L AS ref", "0L AS cur"
    )
    return ref_values_df.union(
        feature_values(current, features).selectExpr("*", "0L AS ref", "1L AS cur")
    )


def fill_missing_features(
    stats_df: DataFrame, grid_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Left join the statistics onto ``grid_df``, filling ``count_cols`` with 0 for features without values."""
    keys = [name for name in grid_df.columns if name in stats_df.columns]
    return grid_df.join(stats_df, keys, "left").fillna(0, list(count_cols))


def _summary_parts(side: str, tally: Tally) -> dict:
    """Compute a slice's partial summary for one side. ``squares`` sums squared deviations from the slice mean."""
    values = tally.values
    counts = tally.counts
    ranks = tally.ranks()
    partials = {"count": counts.sum(), "distinct": len(values)}
    if len(values):
        total = (values * counts).sum()
        sum_of_squares = (counts * (values - total / counts.sum()) ** 2).sum()
        partials |= {
            "sum": total,
            "squares": sum_of_squares,
            "min": values[0],
            "max": values[-1],
        }
        for quartile, q in QUARTILES.items():
            for neighbour, round_fn in _RANK_ROUNDING.items():
                rank = round_fn(q * (tally.total - 1))
                if ranks[0] <= rank < ranks[-1]:
                    partials[f"{quartile}_{neighbour}"] = values[
                        ranks.searchsorted(rank, "right") - 1
                    ]
    return {f"{side}_{name}": value for name, value in partials.items()}


class _ReferenceSlice:
    """The reference CDF within one slice, precomputed so that each comparison scales with the current data."""

    def __init__(self, piece: Slice):
        self.tally = piece.tallies[_REFERENCE_GROUP_ID]
        self.ranks = self.tally.ranks()
        # The CDF equals shares[i] from steps[i] to steps[i + 1]; areas[i] is its integral up to steps[i].
        self.shares = self.ranks / max(self.tally.total, 1)
        self.steps = np.concatenate([[piece.low], self.tally.values, [piece.high]])
        self.areas = np.append(0, (self.shares * np.diff(self.steps)).cumsum())

    def _area_against(
        self,
        values: np.ndarray,
        cur_cdf: np.ndarray,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
    ) -> float:
        """Compute the area between the reference CDF and ``cur_cdf``, which steps at ``values``.

        Each interval between consecutive values is split where the reference CDF crosses ``cur_cdf`` from below.
        """
        start = np.append(self.steps[0], values)
        end = np.append(values, self.steps[-1])
        start_idx = np.append(0, right_idx)
        end_idx = np.append(left_idx, len(self.tally.values))
        crossing_idx = self.shares.searchsorted(cur_cdf)
        split = self.steps[crossing_idx].clip(start, end)
        split_idx = crossing_idx.clip(start_idx, end_idx)

        def signed_area(
            step_from: np.ndarray,
            x_from: np.ndarray,
            step_to: np.ndarray,
            x_to: np.ndarray,
        ) -> np.ndarray:
            cdf_from = self.shares[step_from]
            cdf_to = self.shares[step_to]
            step_span = self.steps[step_to] - self.steps[step_from]
            excess_area = (
                self.areas[step_to] - self.areas[step_from] - cdf_from * step_span
            )
            excess_area += (cdf_to - cdf_from) * (x_to - self.steps[step_to])
            return (cdf_from - cur_cdf) * (x_to - x_from) + excess_area

        segment_areas = signed_area(start_idx, start, split_idx, split), signed_area(
            split_idx, split, end_idx, end
        )
        return sum(np.abs(area).sum() for area in segment_areas)

    def difference_parts(self, current: Tally) -> dict:
        """Compute the slice's partial aggregates for each drift metric. Most require both sides to be non-empty."""
        left_idx, right_idx = (
            self.tally.values.searchsorted(current.values, side)
            for side in ("left", "right")
        )
        ref_counts = self.ranks[right_idx] - self.ranks[left_idx]
        cur_counts = current.counts
        in_reference = ref_counts > 0
        partials = {"unseen_values": (~in_reference).sum()}
        if not self.tally.total or not current.total:
            return partials

        cur_cdf = current.ranks() / current.total
        cdf_diffs = np.append(
            self.shares[left_idx] - cur_cdf[:-1], self.shares[right_idx] - cur_cdf[1:]
        )
        p = ref_counts[in_reference] / self.tally.total
        q = cur_counts[in_reference] / current.total
        # Values found on only one side contribute linearly, so their total probability mass is sufficient.
        ref_only_mass = (
            self.ranks[-1] - self.ranks[0] - ref_counts.sum()
        ) / self.tally.total
        cur_only_mass = cur_counts[~in_reference].sum() / current.total
        shared_divergence = (
            p * np.log(2 * p / (p + q)) + q * np.log(2 * q / (p + q))
        ).sum()
        reached_max = cur_cdf[-1] == 1
        return partials | {
            "largest_gap": np.abs(cdf_diffs).max(initial=0),
            "area": self._area_against(current.values, cur_cdf, left_idx, right_idx),
            "divergence": (
                shared_divergence + (ref_only_mass + cur_only_mass) * math.log(2)
            )
            / 2,
            "chi_square": (((q - p) ** 2 / p).sum() + ref_only_mass) * current.total,
            "ref_at_top": ref_counts[-1:].sum() if reached_max else 0,
            "cur_at_top": cur_counts[-1:].sum() if reached_max else 0,
        }


def _slice_parts(groups: Sequence[int], piece: Slice) -> Iterator[dict]:
    reference = _ReferenceSlice(piece)
    ref_summary = _summary_parts("ref", reference.tally)
    for group in groups:
        current = piece.tallies[group]
        yield {
            "owner": group,
            **ref_summary,
            **_summary_parts("cur", current),
            **reference.difference_parts(current),
        }


def _side_summary(side: str) -> dict[str, str]:
    """Build the SQL expressions that merge one side's partial aggregates into summary statistics."""
    count = f"sum({side}_count)"
    between_slice_squares = (
        f"{side}_count * pow(try_divide({side}_sum, {side}_count) - {side}_center, 2)"
    )
    sum_of_squares = f"if(min({side}_min) = max({side}_max), 0D, sum({side}_squares + {between_slice_squares}))"

    def quartile_expr(name: str, q: float) -> str:
        low, high = (f"max({side}_{name}_{neighbour})" for neighbour in _RANK_ROUNDING)
        return f"{low} + pmod({q}D * ({count} - 1), 1) * ({high} - {low})"

    return {
        f"{SIDES[side]}_count": count,
        f"{side}_distinct": f"sum({side}_distinct)",
        f"{side}_mean": f"max({side}_center)",
        f"{side}_std": f"if({count} > 1, sqrt({sum_of_squares} / ({count} - 1)), NULL)",
        f"{side}_std_pop": f"sqrt(try_divide({sum_of_squares}, {count}))",
        f"{side}_min": f"min({side}_min)",
        f"{side}_max": f"max({side}_max)",
        **{f"{side}_{name}": quartile_expr(name, q) for name, q in QUARTILES.items()},
    }


def sort_reference(reference: DataFrame) -> DataFrame:
    """Presort the reference features so that comparisons can skip scanning and sorting the raw rows."""
    return presort_features(reference, _REFERENCE_GROUP_ID, FEATURES)


def compare_groups(
    reference: DataFrame,
    current: DataFrame,
    group_col: str,
    groups: Sequence[int],
    features: Sequence[str] = FEATURES,
    marks: int | None = None,
    sorted_reference: DataFrame | None = None,
) -> DataFrame:
    """Compare each of the ``groups`` in the int column ``group_col`` with the reference. Return summary
    statistics for both sides and these raw drift metrics, per group and feature:

    * ``largest_gap`` and ``area``: the maximum distance and the area between the two CDFs;
    * ``divergence``: the Jensen-Shannon divergence of the value proportions;
    * ``chi_square``: against the reference proportions, excluding the ``unseen_values`` absent from the reference;
    * ``ref_at_top`` and ``cur_at_top``: each side's count of the group's maximum value.

    Results are exact unless ``marks`` enables value binning in ``slices.measure_slices``. For a bounded
    window of current rows, the stored output of ``sort_reference`` can replace the raw reference rows.
    """
    sources = [to_slice_source(current, group_col, features)]
    if sorted_reference is None:
        sources.append(to_slice_source(reference, str(_REFERENCE_GROUP_ID), features))
    measure_fn = partial(_slice_parts, groups)
    schema = to_ddl(_PART_TYPES)
    partials_df = measure_slices(
        sources,
        features,
        measure_fn,
        schema,
        marks,
        sorted_reference,
        owner_count=len(groups),
    )
    window = over([group_col, "feature"])
    means = (
        f"try_divide(sum({side}_sum) {window}, sum({side}_count) {window}) AS {side}_center"
        for side in SIDES
    )
    metrics = {name: f"sum({name})" for name in _SUMMED_PARTS} | {
        "largest_gap": "max(largest_gap)",
        "distinct_values": "sum(ref_distinct + unseen_values)",
    }
    return (
        partials_df.withColumnRenamed("owner", group_col)
        .selectExpr("*", *means)
        .groupBy(group_col, "feature")
        .agg(
            *aliased_columns(**_side_summary("ref"), **_side_summary("cur"), **metrics)
        )
    )


def compare(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str] = FEATURES,
    marks: int | None = None,
    sorted_reference: DataFrame | None = None,
) -> DataFrame:
    """Return the ``compare_groups`` metrics per feature, treating all current rows as a single group."""
    single_group_df = current.withColumn("whole", F.lit(0))
    return compare_groups(
        reference, single_group_df, "whole", [0], features, marks, sorted_reference
    ).drop("whole")


def compare_categories(
    reference: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the categorical metrics of ``compare`` from value counts, without sorting."""
    counts = paired_values(reference, current, features).groupBy(
        "feature", *aliased_columns(value="value + 0D")
    )
    counts = materialize(counts.agg(*aliased_columns(ref="sum(ref)", cur="sum(cur)")))
    # Safe to broadcast: the totals have one row per feature.
    totals_df = F.broadcast(
        counts.groupBy("feature").agg(
            *aliased_columns(ref_total="sum(ref)", cur_total="sum(cur)")
        )
    )
    proportions = aliased_columns(
        p="try_divide(ref, ref_total)", q="try_divide(cur, cur_total)"
    )
    metrics = aliased_columns(
        reference_count="sum(ref)",
        current_count="sum(cur)",
        distinct_values="count(*)",
        unseen_values="count_if(ref = 0)",
        divergence="sum(if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q)))) / 2",
        chi_square="sum(try_divide(pow(q - p, 2), p)) * sum(cur)",
    )
    count_cols = [
        "reference_count",
        "current_count",
        "distinct_values",
        "unseen_values",
    ]
    metrics_df = (
        counts.join(totals_df, "feature")
        .select("*", *proportions)
        .groupBy("feature")
        .agg(*metrics)
    )
    return fill_missing_features(
        metrics_df, names_to_dataframe(counts.sparkSession, features), count_cols
    )


def to_column_summaries(
    comparison: DataFrame, reference_row_count: int, current_row_count: int
) -> DataFrame:
    """Reshape a comparison into column summaries, with one row per origin and feature."""

    def summary_exprs(side: str, row_count: int) -> dict[str, str]:
        return {
            "origin": text(SIDES[side]),
            "feature": "feature",
            "value_count": f"{SIDES[side]}_count",
            "missing_count": f"{row_count}L - {SIDES[side]}_count",
            "distinct_values": f"{side}_distinct",
            "mean_value": f"{side}_mean",
            "std_value": f"{side}_std",
            "min_value": f"{side}_min",
            **{name: f"{side}_{name}" for name in QUARTILES},
            "max_value": f"{side}_max",
        }

    return comparison.selectExpr(
        inline_rows(
            summary_exprs("ref", reference_row_count),
            summary_exprs("cur", current_row_count),
        )
    )
