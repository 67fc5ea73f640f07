"""Streaming jobs that monitor live traffic: capture ingestion, retention and drift detection."""

from pyspark.sql import DataFrame, SparkSession

from scorewatch.functions.columns import finite_or_null, number
from scorewatch.operators.captures import (
    PRODUCTION_SCHEMA,
    SINGLE,
    arrivals_per_minute,
    production_records,
)
from scorewatch.operators.ordering import ranked
from scorewatch.plans.analysis import TEST_COLUMNS, TEST_SCHEMA, WINDOW_ROWS, analyse
from scorewatch.session import run_concurrently, materialize
from scorewatch.sources.reference import sorted_reference
from scorewatch.sources.workspace import Workspace
from scorewatch.streaming.runner import Stream
from scorewatch.streaming.state import CaptureBuffer, CaptureCount

BUFFER_ROWS = 20_000

HISTORY_SCHEMA = f"{TEST_SCHEMA}, drift_score double, batch_id bigint"


def stream_capture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Append live captures to the ``production`` table used for drift analysis, and maintain a running count.

    Each capture is flattened to one column per feature. Returns the records appended by this stream.
    """
    stream = Stream(
        Workspace(spark, data_dir, out_dir), "capture", files_per_batch, every_seconds
    )
    production = stream.journal("production")
    counter = CaptureCount(stream)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        counter.add(production.append(records, stream.label(batch_id)), batch_id)

    stream.run(production_records(stream.source("captures"), SINGLE), process_batch)
    return production.read(PRODUCTION_SCHEMA, f"{stream.name}-*").drop(
        "source", "upload_id", "record_no"
    )


def stream_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = BUFFER_ROWS,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Retain only the latest ``size`` captures in the production buffer, while still counting all captures."""
    stream = Stream(
        Workspace(spark, data_dir, out_dir), "retention", files_per_batch, every_seconds
    )
    buffer = CaptureBuffer(stream, size)
    counter = CaptureCount(stream)

    def process_batch(captures: DataFrame, batch_id: int) -> None:
        minute_counts = materialize(arrivals_per_minute(captures))
        run_concurrently(
            spark,
            lambda: buffer.add(captures, minute_counts),
            lambda: counter.upsert(minute_counts, batch_id),
        )

    stream.run(stream.source("captures"), process_batch)
    return ranked(
        buffer.read(), [], "unix_micros(received_at)", "~capture_id"
    ).selectExpr(
        "capture_id",
        "received_at",
        "int(score_rank) AS recency",
        "size(features) AS key_count",
        f"{finite_or_null('propensity_score')} AS propensity_score",
        "model_version",
    )


def stream_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: int = WINDOW_ROWS,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Run drift analysis on the latest ``window`` captures after each micro-batch, and return the last result.

    Analysis is skipped until enough captures have arrived. Each result is appended to ``history``.
    """
    stream = Stream(
        Workspace(spark, data_dir, out_dir), "drift", files_per_batch, every_seconds
    )
    buffer = CaptureBuffer(stream, window)
    history = stream.journal(stream.table("history"))

    def process_batch(captures: DataFrame, batch_id: int) -> None:
        if history.has(stream.label(batch_id)):
            return
        reference = stream.workspace.reference()
        recent_captures, sorted_values = run_concurrently(
            spark,
            lambda: buffer.add(captures),
            lambda: sorted_reference(stream.workspace, reference),
        )
        analysis = analyse(reference, recent_captures, sorted_values=sorted_values)
        if analysis.features is not None:
            drift_results = analysis.features.selectExpr(
                *TEST_COLUMNS,
                f"{number(analysis.drift_score)} AS drift_score",
                f"{batch_id}L AS batch_id",
                "current_timestamp() AS analysed_at",
            )
            history.append(drift_results, stream.label(batch_id))

    stream.run(stream.source("captures"), process_batch)
    analyses = history.read(HISTORY_SCHEMA)
    return analyses.filter(
        analyses.batch_id == analyses.selectExpr("max(batch_id)").first()[0]
    ).drop("batch_id")
