"""Check the expression builders against the standard library and published critical values."""

import math

import pytest

from scorewatch.functions import columns, times


def evaluate(spark, expression: str, values) -> list:
    rows = (
        spark.sql(f"SELECT explode({columns.double_array_literal(values)}) AS x")
        .selectExpr(expression)
        .collect()
    )
    return [row[0] for row in rows]


def test_literals_round_trip(spark):
    strings = ["it's", "back\\slash\\", "'); --", "é ٣", "", "${env:HOME}"]
    assert (
        spark.range(1).selectExpr(columns.string_array_literal(strings)).first()[0]
        == strings
    )
    values = [0.1, -1e-300, 1.7e308, math.inf, -math.inf]
    assert evaluate(spark, "x", values) == values


def test_periods_and_days_use_utc_before_and_after_epoch(spark):
    timestamp_expr = "timestamp_seconds(x)"
    seconds = [-0.5, 0, 299.999, 86_400]
    assert evaluate(spark, times.period_no(timestamp_expr, 300), seconds) == [
        -1,
        0,
        0,
        288,
    ]
    assert evaluate(spark, f"unix_date({times.utc_day(timestamp_expr)})", seconds) == [
        -1,
        0,
        0,
        1,
    ]
    assert evaluate(spark, times.format_utc(timestamp_expr), [-0.5]) == [
        "1969-12-31T23:59:59.500000"
    ]
