"""Drift detection on the numeric columns shared by a schemaless reference dataset and live traffic."""

from functools import reduce

from pyspark.sql import DataFrame

from scorewatch.functions.columns import aliased_columns, string_array_literal
from scorewatch.operators.distributions import compare
from scorewatch.operators.drift import with_chosen_test

# Prediction outputs and metadata, which are not customer features.
EXCLUDED_COLUMNS = ("prediction", "propensity_score", "timestamp", "model_version")
# Each task holds a matrix with one row per column, so very wide records are compared in batches of columns.
COLUMNS_AT_ONCE = 500


def column_statuses(reference: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return each reference ``features`` key as ``column_name``, with a status of 'compared' or the skip reason."""
    entries = reference.selectExpr(
        "explode(features) AS (column_name, value)", "non_numeric"
    )
    is_numeric = (
        "count(value) > 0 AND NOT any(array_contains(non_numeric, column_name))"
    )
    traffic_columns = traffic.selectExpr(
        "explode(map_keys(features)) AS column_name", "true AS shared"
    ).distinct()
    status = (
        f"CASE WHEN array_contains({string_array_literal(EXCLUDED_COLUMNS)}, column_name) THEN 'excluded' "
        "WHEN shared IS NULL THEN 'not_shared' WHEN NOT numeric THEN 'not_numeric' ELSE 'compared' END"
    )
    column_flags = (
        entries.groupBy("column_name")
        .agg(*aliased_columns(numeric=is_numeric))
        .join(traffic_columns, "column_name", "left")
    )
    return column_flags.select("column_name", *aliased_columns(status=status))


def select_drift_tests(
    reference: DataFrame, traffic: DataFrame, names: list[str]
) -> DataFrame:
    """Compare the named ``features`` keys between reference and traffic, and select a drift test for each."""
    batches = (
        names[start : start + COLUMNS_AT_ONCE]
        for start in range(0, len(names), COLUMNS_AT_ONCE)
    )
    return with_chosen_test(
        reduce(
            DataFrame.union, (compare(reference, traffic, batch) for batch in batches)
        )
    )
