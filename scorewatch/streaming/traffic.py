"""Streaming service metrics computed from the API call log and scraped samples.

Calls are deduplicated and aggregated by event time (``called_at``), regardless of how late they are logged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions.columns import (
    finite_or_null,
    is_finite,
    aliased_columns,
    number,
)
from scorewatch.functions.times import MICROS_PER_SECOND, period_start, seconds_between
from scorewatch.operators import service
from scorewatch.operators.timeseries import SERIES_KEYS
from scorewatch.session import run_concurrently, create_local_df
from scorewatch.sources.workspace import Workspace
from scorewatch.streaming.runner import Stream
from scorewatch.streaming.state import Rollup, TotalsTable, WindowTable, once_each

RATE_SECONDS = 60
SLIDE_SECONDS = 30
SNAPSHOT_SECONDS = 30
LATENESS_THRESHOLD_SECONDS = 600


def _sum_exprs(*columns: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in columns}


def _explode_sliding_windows(calls: DataFrame, seconds: int) -> DataFrame:
    """Explode each call into one row per sliding window that contains it."""
    windows = calls.withColumn(
        "window",
        F.window("called_at", f"{seconds} seconds", f"{SLIDE_SECONDS} seconds"),
    )
    return windows.selectExpr(*calls.columns, "window.start AS window_start")


def _window_end_expr(seconds: int) -> str:
    return f"timestamp_micros(unix_micros(window_start) + {seconds * MICROS_PER_SECOND}) AS window_end"


def _tumbling_window_expr() -> str:
    return f"{period_start('called_at', service.WINDOW_SECONDS)} AS window_start"


def _upsert_running_totals(
    stream: Stream,
    calls: DataFrame,
    table: WindowTable | TotalsTable,
    to_increments: Callable[[DataFrame], DataFrame],
    also: Callable[[DataFrame, int], None] = lambda new_calls, batch_id: None,
) -> DataFrame:
    """Deduplicate calls, upsert their increments into the table, and return the table when the stream ends."""
    spark = stream.workspace.spark

    def process_batch(new_calls: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: table.upsert(to_increments(new_calls), batch_id),
            lambda: also(new_calls, batch_id),
        )

    stream.run(calls, once_each(stream, "call_id", "called_at", process_batch))
    return table.read(to_increments(create_local_df(spark, [], calls.schema)))


def stream_window_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Track the request rate per route and status over one-minute windows that slide by 30 seconds."""
    stream = Stream(
        Workspace(spark, data_dir, out_dir),
        "window_counts",
        files_per_batch,
        every_seconds,
    )
    group_keys = ["http_method", "endpoint", "status"]
    rollup = Rollup(
        ["window_start", *group_keys],
        _sum_exprs("requests"),
        [
            _window_end_expr(RATE_SECONDS),
            f"requests / {number(RATE_SECONDS)} AS per_second",
        ],
    )
    return _upsert_running_totals(
        stream,
        stream.source("api_calls").select("call_id", "called_at", *group_keys),
        WindowTable(stream, rollup),
        lambda calls: _explode_sliding_windows(calls, RATE_SECONDS).selectExpr(
            "*", "1L AS requests"
        ),
    ).select(*rollup.keys, "window_end", "requests", "per_second")


def stream_error_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Track the prediction error rate and its status colour over five-minute windows that slide by 30 seconds."""
    stream = Stream(
        Workspace(spark, data_dir, out_dir),
        "error_rate",
        files_per_batch,
        every_seconds,
    )
    rate = service.error_rate("errors", "predictions")
    rollup = Rollup(
        ["window_start"],
        _sum_exprs("predictions", "errors"),
        [
            _window_end_expr(service.WINDOW_SECONDS),
            f"{rate} AS error_rate",
            f"{service.error_color(rate)} AS color",
        ],
    )
    outcomes = stream.source("api_calls").selectExpr(
        "call_id",
        "called_at",
        f"int({service.IS_PREDICTION}) AS predictions",
        f"int(({service.ERROR_TYPE}) IS NOT NULL) AS errors",
    )

    def to_increments(calls: DataFrame) -> DataFrame:
        """Pre-aggregate calls per slide interval before exploding, since each call falls in ten windows."""
        by_slide = calls.groupBy(
            *aliased_columns(called_at=period_start("called_at", SLIDE_SECONDS))
        )
        return _explode_sliding_windows(
            by_slide.agg(*aliased_columns(**rollup.measures)), service.WINDOW_SECONDS
        )

    windows = _upsert_running_totals(
        stream,
        outcomes.filter("predictions + errors > 0"),
        WindowTable(stream, rollup),
        to_increments,
    )
    return windows.select(
        "window_start", "window_end", "predictions", "errors", "error_rate", "color"
    )


def stream_latency_quantiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Track p50, p95 and p99 prediction latency per five-minute window, estimated from histogram buckets."""
    stream = Stream(
        Workspace(spark, data_dir, out_dir),
        "latency_quantiles",
        files_per_batch,
        every_seconds,
    )
    bounds = {
        f"bucket_{i}": bound
        for i, bound in enumerate(service.PREDICTION_LATENCY_BOUNDS)
    }
    bounds["observations"] = float("inf")
    buckets = ", ".join(
        f"struct({number(bound)} AS le, {name} AS count)"
        for name, bound in bounds.items()
    )
    rollup = Rollup(
        ["window_start"],
        _sum_exprs(*bounds),
        service.latency_quantiles(f"array({buckets})"),
    )
    bucket_indicators = [
        f"int(prediction_seconds <= {number(bound)}) AS {name}"
        for name, bound in bounds.items()
    ]
    timed_calls = stream.source("api_calls").filter(
        f"{service.IS_PREDICTION} AND {is_finite('prediction_seconds')}"
    )
    return _upsert_running_totals(
        stream,
        timed_calls.select("call_id", "called_at", "prediction_seconds"),
        WindowTable(stream, rollup),
        lambda calls: calls.selectExpr(_tumbling_window_expr(), *bucket_indicators),
    ).select("window_start", "observations", *service.LATENCY_QUANTILES)


def stream_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Track request, prediction, error and score totals per model version, persisted across restarts."""
    stream = Stream(
        Workspace(spark, data_dir, out_dir), "counters", files_per_batch, every_seconds
    )
    statuses = {200: "predictions", **service.PREDICT_ERRORS}
    rollup = Rollup(
        ["model_name", "model_version"],
        {
            **_sum_exprs("requests", *statuses.values(), "scores", "score_sum"),
            "last_called_at": "max(last_called_at)",
        },
        ["try_divide(score_sum, scores) AS mean_score"],
    )
    predict_calls = stream.source("api_calls").filter(service.IS_PREDICT_CALL)
    return _upsert_running_totals(
        stream,
        predict_calls.selectExpr(
            "call_id",
            "called_at",
            "model_name",
            f"{service.VERSION_LABEL} AS model_version",
            "status",
            f"if(status = 200, {finite_or_null('propensity_score')}, NULL) AS score",
        ),
        TotalsTable(stream, rollup),
        lambda calls: calls.selectExpr(
            *rollup.keys,
            "1 AS requests",
            *(f"int(status = {status}) AS {name}" for status, name in statuses.items()),
            "int(score IS NOT NULL) AS scores",
            "score AS score_sum",
            "called_at AS last_called_at",
        ),
    ).select(
        *rollup.keys, "requests", *statuses.values(), "mean_score", "last_called_at"
    )


def stream_late_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Count on-time and late calls per five-minute window, and append late calls to the ``late`` table.

    A call is late if it was logged more than ten minutes after it was made. Unlike a watermark, this rule
    does not depend on processing order and drops no data.
    """
    stream = Stream(
        Workspace(spark, data_dir, out_dir),
        "late_calls",
        files_per_batch,
        every_seconds,
    )
    late_table = stream.journal(stream.table("late"))
    delay = seconds_between("called_at", "logged_at")
    is_late = f"{delay} > {LATENESS_THRESHOLD_SECONDS}"
    rollup = Rollup(
        ["window_start"],
        {
            **_sum_exprs("on_time_calls", "late_calls"),
            "max_delay_seconds": "max(max_delay_seconds)",
        },
    )
    # Only late calls need the full record, so on-time calls carry just three columns.
    late_record_expr = f"if({is_late}, struct(*), NULL) AS late"

    def append_late_calls(calls: DataFrame, batch_id: int) -> None:
        late_table.append(
            calls.filter("late IS NOT NULL").select("late.*"), stream.label(batch_id)
        )

    return _upsert_running_totals(
        stream,
        stream.source("api_calls").selectExpr(
            "call_id", "called_at", "logged_at", late_record_expr
        ),
        WindowTable(stream, rollup),
        lambda calls: calls.selectExpr(
            _tumbling_window_expr(),
            "int(late IS NULL) AS on_time_calls",
            "int(late IS NOT NULL) AS late_calls",
            f"{delay} AS max_delay_seconds",
        ),
        append_late_calls,
    )


def stream_scrape_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Downsample scraped metrics to the latest finite value per series and 30-second interval."""
    stream = Stream(
        Workspace(spark, data_dir, out_dir),
        "scrape_snapshot",
        files_per_batch,
        every_seconds,
    )
    latest_aggs = {
        "scraped_at": "max(scraped_at)",
        "sample_value": "max_by(sample_value, scraped_at)",
    }
    table = WindowTable(stream, Rollup(["interval_start", *SERIES_KEYS], latest_aggs))
    samples = stream.source("metric_samples").filter(is_finite("sample_value"))
    samples = samples.selectExpr(
        "*", f"{period_start('scraped_at', SNAPSHOT_SECONDS)} AS interval_start"
    )
    stream.run(samples, table.upsert)
    return table.read(create_local_df(spark, [], samples.schema)).select(
        *SERIES_KEYS, "interval_start", *latest_aggs
    )
