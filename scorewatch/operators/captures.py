"""Captured predictions: production schema, arrival ordering and completeness metrics."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.batches import to_list_array, to_numpy_matrix
from scorewatch.functions.columns import (
    finite_or_null,
    is_finite,
    aliased_columns,
    number,
    over,
    text,
    string_array_literal,
)
from scorewatch.functions.times import DAY_SECONDS, period_no, format_utc
from scorewatch.operators.distributions import feature_values, fill_missing_features
from scorewatch.operators.lookups import names_to_dataframe
from scorewatch.operators.ordering import TOP_K_LIMIT, CUMULATIVE_FRAME, last_rows
from scorewatch.operators.quality import MAX_MISSING_RATE
from scorewatch.schema import FEATURES, to_ddl, has_feature_map
from scorewatch.session import run_concurrently, materialize, create_local_df

# Source values for records sent to the monitor. Records served by a stream use the stream's name instead.
SINGLE, UPLOADED = "capture", "upload"

# Within a source, the record key is either capture_id or (upload_id, record_no).
_ARRIVAL_TYPES = {
    "source": "string",
    "capture_id": "bigint",
    "upload_id": "bigint",
    "record_no": "int",
    "received_at": "timestamp",
}
PRODUCTION_TYPES = {
    **_ARRIVAL_TYPES,
    "record_time": "string",
    "prediction": "double",
    "propensity_score": "double",
    "model_version": "string",
    "other_keys": "int",
    **dict.fromkeys(FEATURES, "double"),
}
PRODUCTION_SCHEMA = to_ddl(PRODUCTION_TYPES)


def record_time(sent: str) -> str:
    """Return SQL for the unvalidated client timestamp, falling back to ``received_at`` if it is null or empty."""
    return f"coalesce(nullif({sent}, ''), {format_utc('received_at')})"


def _conform_to_schema(
    rows: DataFrame, column_types: dict[str, str], source: str | None
) -> DataFrame:
    exprs = {name: name for name in rows.columns} | (
        {"source": text(source)} if source else {}
    )
    return rows.selectExpr(
        *(
            f"cast({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in column_types.items()
        )
    )


def to_production_schema(rows: DataFrame, source: str) -> DataFrame:
    """Conform ``rows`` to the production schema, filling missing columns with nulls."""
    return _conform_to_schema(rows, PRODUCTION_TYPES, source)


def to_feature_map_schema(rows: DataFrame, source: str | None = None) -> DataFrame:
    """Select the arrival-order columns and the ``features`` map, building it from non-null features if absent."""
    if not has_feature_map(rows):
        feature_map = F.expr(
            f"map_from_arrays({string_array_literal(FEATURES)}, array({', '.join(FEATURES)}))"
        )
        rows = rows.withColumn(
            "features", F.map_filter(feature_map, lambda _, value: value.isNotNull())
        )
    return _conform_to_schema(
        rows, {**_ARRIVAL_TYPES, "features": "map<string, double>"}, source
    )


def _in_canonical_order(maps: pa.Array) -> pa.Array:
    return to_list_array(to_numpy_matrix(maps, FEATURES))


def production_records(captures: DataFrame, source: str) -> DataFrame:
    """Convert single captures to production records, with one column per feature and non-finite values set to null.

    Spark map lookups are linear scans, so looking up every feature takes quadratic time. Converting a whole
    Arrow batch of maps to arrays in canonical order is about ten times faster.
    """
    vectors_df = captures.withColumn(
        "vector", F.arrow_udf(_in_canonical_order, "array<double>")("features")
    )
    records_df = vectors_df.selectExpr(
        "capture_id",
        "received_at",
        f"{record_time('client_time')} AS record_time",
        "model_version",
        f"size(array_except(map_keys(features), {string_array_literal(FEATURES)})) AS other_keys",
        *(
            f"{finite_or_null(name)} AS {name}"
            for name in ("prediction", "propensity_score")
        ),
        *(
            f"{finite_or_null(f'vector[{i}]')} AS {name}"
            for i, name in enumerate(FEATURES)
        ),
    )
    return to_production_schema(records_df, source)


def arrival_order(traffic: DataFrame) -> list[str]:
    """Return the integer SQL sort keys that order captures or production records by arrival."""
    if "upload_id" not in traffic.columns:
        return ["unix_micros(received_at)", "capture_id"]
    return [
        "unix_micros(received_at)",
        "coalesce(capture_id, upload_id)",
        "coalesce(record_no, 0)",
        "hash(source)",
    ]


def arrivals_per_minute(traffic: DataFrame) -> DataFrame:
    """Count ``captures`` per ``minute`` since the epoch, omitting minutes with no traffic."""
    return traffic.groupBy(*aliased_columns(minute=period_no("received_at", 60))).agg(
        *aliased_columns(captures="count(*)")
    )


def window_start(minute_counts: DataFrame, count: int) -> int | None:
    """Return the starting minute of the latest ``count`` arrivals in epoch seconds, or None if there are fewer."""
    running_total = (
        f"sum(captures) {over([], 'minute DESC', CUMULATIVE_FRAME)} AS so_far"
    )
    recent_df = (
        minute_counts.orderBy(F.desc("minute"))
        .limit(count)
        .selectExpr("minute", running_total)
    )
    return (
        recent_df.filter(f"so_far >= {count}").selectExpr("max(minute) * 60").first()[0]
    )


def first_window_start(subsets: Iterable[DataFrame], count: int) -> int | None:
    """Return the ``window_start`` of the first subset with at least ``count`` arrivals, or None.

    This is a lower bound on the window start for all traffic.
    """
    starts = (window_start(arrivals_per_minute(df), count) for df in subsets)
    return next((start for start in starts if start is not None), None)


def filter_since(traffic: DataFrame, start: int | None) -> DataFrame:
    return (
        traffic
        if start is None
        else traffic.filter(f"received_at >= timestamp_seconds({start}L)")
    )


def latest_captures(
    traffic: DataFrame, count: int | None, minute_counts: DataFrame | None = None
) -> DataFrame:
    """Return the latest ``count`` captures by arrival, or all captures if ``count`` is None.

    The window start is computed from per-minute arrival counts, which the caller may pass as ``minute_counts``.
    The resulting filter is pushed down to the Parquet scan, so wide records are read only from that point on.
    Without it, every task would send its own top-k rows to the task that merges them.
    """
    if count is None:
        return traffic
    if 0 < count <= TOP_K_LIMIT:
        counts_df = (
            arrivals_per_minute(traffic) if minute_counts is None else minute_counts
        )
        traffic = filter_since(traffic, window_start(counts_df, count))
    return last_rows(traffic, arrival_order(traffic), count)


def nightly_check_windows(
    traffic: DataFrame, count: int, hour: int, check_days: Sequence[int] | None = None
) -> DataFrame:
    """Return the latest ``count`` captures before each nightly check, with a ``check_day`` column added.

    Checks run at ``hour`` UTC on the day after each day of traffic, or only on ``check_days`` if given. A check
    needs at most the latest ``count`` captures from any interval between consecutive checks. Each interval's
    cutoff is computed from the timestamp column alone, using a top-k that runs before the shuffle.
    """
    next_check = period_no(f"(received_at + INTERVAL {24 - hour} HOURS)", DAY_SECONDS)
    traffic_by_interval = traffic.selectExpr("*", f"{next_check} AS next_check")

    def get_latest_per_interval(rows: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
        recency = f"row_number() {over(['next_check'], ', '.join(f'{key} DESC' for key in sort_keys))}"
        return rows.selectExpr("*", f"{recency} AS recency").filter(
            f"recency <= {count}"
        )

    timestamps_df = get_latest_per_interval(
        traffic_by_interval.select("next_check", "received_at"), ["received_at"]
    )
    intervals = timestamps_df.groupBy("next_check").agg(
        *aliased_columns(size="count(*)", start="unix_micros(min(received_at))")
    )
    day_range_df = traffic.selectExpr(
        *(period_no(f"{agg}(received_at)", DAY_SECONDS) for agg in ("min", "max"))
    )
    intervals, (first_day, last_day) = run_concurrently(
        traffic.sparkSession, intervals.collect, day_range_df.first
    )

    # Row limit for each (check, interval) pair. The date range bounds the size of this list.
    limits = []
    intervals = sorted(intervals, reverse=True)
    for check_day in (
        (check_days or range(first_day + 1, last_day + 2)) if intervals else ()
    ):
        remaining = count
        for interval in intervals:
            if interval.next_check <= check_day and remaining > 0:
                limits.append((check_day, interval.next_check, remaining))
                remaining -= interval.size
    starts_df = create_local_df(
        traffic.sparkSession, intervals, "next_check bigint, size bigint, start bigint"
    )
    limits_df = create_local_df(
        traffic.sparkSession, limits, "check_day int, next_check bigint, wanted int"
    )
    recent_df = traffic_by_interval.join(starts_df, "next_check").filter(
        "unix_micros(received_at) >= start"
    )
    windows_df = (
        get_latest_per_interval(recent_df, arrival_order(traffic))
        .join(limits_df, "next_check")
        .filter("recency <= wanted")
    )
    return materialize(windows_df.select("check_day", *traffic.columns))


def missing_ratios(traffic: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the fraction of captures with a missing or non-finite value, per group and feature."""
    totals_df = traffic.groupBy(*keys).agg(*aliased_columns(capture_count="count(*)"))
    present_df = (
        feature_values(traffic, keys=keys)
        .groupBy(*keys, "feature")
        .agg(*aliased_columns(present="count(*)"))
    )
    grid_df = totals_df.selectExpr(
        "*", f"explode({string_array_literal(FEATURES)}) AS feature"
    )
    return fill_missing_features(present_df, grid_df, ["present"]).selectExpr(
        *keys,
        "feature",
        "capture_count",
        "capture_count - present AS missing_count",
        "missing_count / capture_count AS missing_ratio",
        f"missing_ratio <= {number(MAX_MISSING_RATE)} AS passed",
    )


def column_coverage(reference: DataFrame, captures: DataFrame) -> DataFrame:
    """Count the values in ``reference`` and ``captures`` for every expected feature and every captured key."""
    expected_df = names_to_dataframe(reference.sparkSession, FEATURES, "column_name")
    reference_values_df = feature_values(reference).selectExpr(
        "feature AS column_name", "true AS from_reference"
    )
    captured_values_df = captures.selectExpr(
        "explode(features) AS (column_name, value)", "received_at"
    )
    combined_df = expected_df.unionByName(
        reference_values_df, allowMissingColumns=True
    ).unionByName(captured_values_df, allowMissingColumns=True)
    return (
        combined_df.groupBy("column_name")
        .agg(
            *aliased_columns(
                in_reference=f"array_contains({string_array_literal(FEATURES)}, column_name)",
                reference_values="count(from_reference)",
                captures_with_key="count(received_at)",
                current_values=f"count_if({is_finite('value')})",
                first_seen="min(received_at)",
                last_seen="max(received_at)",
            )
        )
        .selectExpr("*", "reference_values > 0 AND current_values > 0 AS comparable")
    )
