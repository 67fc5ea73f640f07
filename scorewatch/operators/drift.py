"""Per-feature drift tests, automatic test selection and dataset-level drift detection.

The tests take the output of ``distributions.compare``. Results are null when either side has no values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from scorewatch.functions.columns import (
    is_true,
    aliased_columns,
    number,
    inline_rows,
    text,
    string_array_literal,
)
from scorewatch.functions.tails import (
    chi_square_upper,
    kolmogorov_upper,
    normal_two_sided,
    reported,
)
from scorewatch.operators.distributions import fill_missing_features, paired_values
from scorewatch.operators.lookups import names_to_dataframe
from scorewatch.schema import BINARY_FEATURES, FEATURES

# Thresholds for feature drift (p-value, distance) and dataset drift (fraction of drifted features).
SIGNIFICANCE = 0.05
DISTANCE_LIMIT = 0.1
DRIFT_SHARE = 0.5
# Above this reference size, even small shifts are significant, so distances are used instead of p-values.
LARGE_REFERENCE = 1000
# A feature with at most this many distinct values is categorical.
MAX_CATEGORIES = 5
MIN_DEVIATION = 0.001

_COUNT_COLUMNS = ("feature", "reference_count", "current_count")
_BOTH_SIDES_NONEMPTY = "reference_count > 0 AND current_count > 0"
_SIGNIFICANT = f"p_value < {number(SIGNIFICANCE)} AS drifted"

NORMED_AREA = f"area / greatest(ref_std_pop, {number(MIN_DEVIATION)})"
_JENSEN_SHANNON = "sqrt(if(divergence < 0, 0D, divergence))"
_SCALED_GAP = "largest_gap * sqrt(try_divide(double(reference_count) * current_count, reference_count + current_count))"
_KS_P = kolmogorov_upper("scaled_gap")
_CHI_SQUARE_P = (
    "CASE WHEN unseen_values > 0 THEN 0D WHEN distinct_values = 1 THEN 1D "
    f"ELSE {chi_square_upper('chi_square', '(distinct_values - 1)')} END"
)
_Z_P = f"coalesce({normal_two_sided('z')}, 1D)"


def _null_if_either_empty(expr: str) -> str:
    return f"if({_BOTH_SIDES_NONEMPTY}, {expr}, NULL)"


def _z_statistic(ref_successes: str, cur_successes: str) -> str:
    """Build the two-proportion z-statistic expression, which is null if the pooled proportion is 0 or 1."""
    pooled = (
        f"(({ref_successes} + {cur_successes}) / (reference_count + current_count))"
    )
    std_error = (
        f"sqrt({pooled} * (1 - {pooled}) * (1 / reference_count + 1 / current_count))"
    )
    return _null_if_either_empty(
        f"try_divide({ref_successes} / reference_count - {cur_successes} / current_count, {std_error})"
    )


def _with_p_value(df: DataFrame, p_value: str) -> DataFrame:
    raw_p_df = df.selectExpr("*", f"{_null_if_either_empty(p_value)} AS raw_p")
    return raw_p_df.selectExpr("*", f"{reported('raw_p')} AS p_value")


def kolmogorov_smirnov(comparison: DataFrame) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test, using the asymptotic p-value."""
    results_df = _with_p_value(
        comparison.selectExpr("*", f"{_SCALED_GAP} AS scaled_gap"), _KS_P
    )
    return results_df.selectExpr(
        *_COUNT_COLUMNS, "largest_gap AS statistic", "p_value", _SIGNIFICANT
    )


def wasserstein(comparison: DataFrame) -> DataFrame:
    """Return the Wasserstein distance, both raw and normalized by the reference standard deviation."""
    return comparison.selectExpr(
        *_COUNT_COLUMNS,
        "area AS distance",
        f"{_null_if_either_empty('ref_std_pop')} AS reference_std",
        f"{NORMED_AREA} AS normed_distance",
        f"{NORMED_AREA} >= {number(DISTANCE_LIMIT)} AS drifted",
    )


def chi_square(comparison: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test against the reference proportions. Unseen categories always count as drift."""
    return _with_p_value(comparison, _CHI_SQUARE_P).selectExpr(
        *_COUNT_COLUMNS,
        "distinct_values AS categories",
        f"{_null_if_either_empty('if(unseen_values = 0, chi_square, NULL)')} AS statistic",
        "p_value",
        _SIGNIFICANT,
    )


def jensen_shannon(comparison: DataFrame) -> DataFrame:
    """Compute the Jensen-Shannon distance between the category proportions, using natural logarithms."""
    return comparison.selectExpr(
        *_COUNT_COLUMNS,
        "distinct_values AS categories",
        f"{_null_if_either_empty(_JENSEN_SHANNON)} AS distance",
    ).selectExpr("*", f"distance >= {number(DISTANCE_LIMIT)} AS drifted")


def proportion_z(
    reference: DataFrame, current: DataFrame, features: Sequence[str] = BINARY_FEATURES
) -> DataFrame:
    """Run a z-test on the proportion of ones. This needs only four counts per feature and no sorting."""
    counts_df = (
        paired_values(reference, current, features)
        .groupBy("feature")
        .agg(
            *aliased_columns(
                reference_count="sum(ref)",
                current_count="sum(cur)",
                ref_ones="sum(if(value = 1, ref, 0))",
                cur_ones="sum(if(value = 1, cur, 0))",
            )
        )
    )
    counts_df = fill_missing_features(
        counts_df,
        names_to_dataframe(reference.sparkSession, features),
        _COUNT_COLUMNS[1:],
    )
    return _with_p_value(
        counts_df.selectExpr("*", f"{_z_statistic('ref_ones', 'cur_ones')} AS z"), _Z_P
    ).selectExpr(
        *_COUNT_COLUMNS,
        "try_divide(ref_ones, reference_count) AS reference_share",
        "try_divide(cur_ones, current_count) AS current_share",
        "z",
        "p_value",
        _SIGNIFICANT,
    )


def with_chosen_test(comparison: DataFrame) -> DataFrame:
    """Select a drift test for each feature and add ``test_name``, ``drift_value`` and ``drifted``.

    The reference size determines whether a distance or a p-value is used, and the number of distinct values
    determines whether the test is categorical or numeric.
    """
    is_large_reference = f"reference_count > {LARGE_REFERENCE}"
    is_categorical = f"distinct_values <= {MAX_CATEGORIES}"
    test_name_expr = (
        f"CASE WHEN {is_large_reference} THEN if({is_categorical}, 'jensen_shannon', 'wasserstein') "
        f"WHEN distinct_values <= 2 THEN 'proportion_z' WHEN {is_categorical} THEN 'chi_square' ELSE 'ks' END"
    )
    test_inputs_df = comparison.select(
        "*",
        *aliased_columns(
            test_name=_null_if_either_empty(test_name_expr),
            z=_z_statistic("ref_at_top", "cur_at_top"),
            scaled_gap=_SCALED_GAP,
        ),
    )
    p_value = (
        f"CASE test_name WHEN 'proportion_z' THEN {_Z_P} WHEN 'chi_square' THEN {_CHI_SQUARE_P} "
        f"WHEN 'ks' THEN {_KS_P} END"
    )
    distance = f"CASE test_name WHEN 'jensen_shannon' THEN {_JENSEN_SHANNON} WHEN 'wasserstein' THEN {NORMED_AREA} END"
    return _with_p_value(test_inputs_df, p_value).selectExpr(
        *comparison.columns,
        "test_name",
        f"coalesce(p_value, {distance}) AS drift_value",
        f"coalesce(p_value < {number(SIGNIFICANCE)}, {distance} >= {number(DISTANCE_LIMIT)}) AS drifted",
    )


def summarize_drift(
    results_df: DataFrame,
    keys: Sequence[str] = (),
    drift_share: float = DRIFT_SHARE,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate test results into the fraction of drifted features, a drift flag and any aggregates in ``also``."""
    drifted_names = f"collect_list(if({is_true('drifted')}, feature, NULL))"
    score = "coalesce(try_divide(count_if(drifted), count(drifted)), 0D)"
    return results_df.groupBy(*keys).agg(
        *aliased_columns(
            total_features="int(count(drifted))",
            drifted_count="int(count_if(drifted))",
            drift_score=score,
            drift_detected=f"{score} >= {number(drift_share)}",
            drifted_features=f"array_union(array_intersect({string_array_literal(FEATURES)}, {drifted_names}), sort_array({drifted_names}))",
        ),
        *also,
    )


def to_gauge_rows(
    results_df: DataFrame, current_row_count: int, drift_share: float = DRIFT_SHARE
) -> DataFrame:
    """Convert per-feature test results to gauge rows for dashboards and alerts. ``results_df`` is read twice."""

    def gauge_exprs(metric: str, feature: str, value: str) -> dict[str, str]:
        return {
            "metric": text(metric),
            "feature_name": feature,
            "gauge_value": f"double({value})",
        }

    overall_df = summarize_drift(results_df, drift_share=drift_share).selectExpr(
        inline_rows(
            gauge_exprs("monitor_drifted_features", "''", "drifted_count"),
            gauge_exprs("monitor_drift_score", "''", "drift_score"),
            gauge_exprs("monitor_drift_detected", "''", "drift_detected"),
        )
    )
    per_feature_df = results_df.selectExpr(
        inline_rows(
            gauge_exprs("monitor_feature_drift", "feature", "drifted"),
            gauge_exprs(
                "monitor_missing_ratio",
                "feature",
                f"try_divide({current_row_count}L - current_count, {current_row_count}L)",
            ),
        )
    )
    return overall_df.union(per_feature_df.filter("gauge_value IS NOT NULL"))
