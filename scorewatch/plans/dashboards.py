"""Operational metrics computed from the service's logs and from the time series scraped from its processes.

All jobs count duplicate rows once. Windows are aligned to UTC and have an inclusive start.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scorewatch.functions.columns import number
from scorewatch.operators import panels, service, timeseries
from scorewatch.sources.retention import RetainedSamples
from scorewatch.sources.tables import read_table
from scorewatch.sources.workspace import Workspace

RETENTION_DAYS = 30


def _read_metric_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    return Workspace(spark, data_dir, out_dir).metric_samples()


def service_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the service's requests, predictions and errors by their labels."""
    return service.call_counters(read_table(spark, data_dir, "api_calls"))


def service_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative-bucket histograms of request latency, prediction latency and score."""
    return service.call_histograms(read_table(spark, data_dir, "api_calls"))


def feature_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of raw values for each feature name in the scoring requests."""
    return service.request_value_histograms(
        read_table(spark, data_dir, "predict_requests")
    )


def error_rate_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction error rate per five-minute window of the log, filling gaps with zeros."""
    return service.error_timeline(read_table(spark, data_dir, "api_calls"))


def counter_increase(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each scraped counter's increase per five-minute window, accounting for counter resets.

    Values are not extrapolated, so any increase between a process's last scrape and its restart is lost.
    """
    counters = _read_metric_samples(spark, data_dir, out_dir).filter(
        timeseries.IS_COUNTER
    )
    windows = timeseries.aggregate_series_windows(counters, service.WINDOW_SECONDS)
    return windows.drop("last_value", "last_at").selectExpr(
        "*", f"increase / {number(service.WINDOW_SECONDS)} AS per_second"
    )


def counter_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute trailing per-second rates at every scrape for the request, prediction and score charts."""
    samples = _read_metric_samples(spark, data_dir, out_dir)
    rates = (
        timeseries.trailing_rates(
            samples.filter(samples.metric.isin(*metrics)), window_seconds
        )
        for window_seconds, metrics in panels.RATE_RANGES.items()
    )
    return reduce(DataFrame.union, rates)


def bucket_latency_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate p50, p95 and p99 prediction latency per five-minute window from scraped histogram buckets."""
    return panels.scraped_latency_quantiles(
        _read_metric_samples(spark, data_dir, out_dir)
    )


def mean_score_from_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each process's mean propensity score per five-minute window from its scraped sum and count."""
    return panels.mean_scores(_read_metric_samples(spark, data_dir, out_dir))


def latest_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest value of each series, as shown in single-value panels, and flag each metric's top series."""
    return timeseries.get_latest_values(_read_metric_samples(spark, data_dir, out_dir))


def dashboard_service_panels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the request, latency, error-rate and model-version panels, with colours, over the full history."""
    return panels.service_panels(_read_metric_samples(spark, data_dir, out_dir))


def dashboard_drift_panels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the drift panels for every monitor and hour: status, score, drifted features and analyses."""
    return panels.drift_panels(_read_metric_samples(spark, data_dir, out_dir))


def drift_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the drift alert rules over the scraped gauges, and list when each alert fired and resolved."""
    return timeseries.alert_periods(
        _read_metric_samples(spark, data_dir, out_dir), panels.DRIFT_ALERTS
    )


def expire_metric_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Retain the last ``days`` of scraped samples, deduplicated, and return the retained and expired counts.

    Incoming samples are merged with those already retained in the workspace. Only days that gain or lose
    a sample are rewritten. The workspace's dashboards read the retained samples plus any newer input.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return RetainedSamples(spark, workspace.path("metric_samples")).update(
        workspace.delivered("metric_samples"), days
    )
