"""The monitoring dashboard's panels and alert rules, computed from scraped samples over all history."""

from pyspark.sql import DataFrame

from scorewatch.functions.columns import aliased_columns, text, status_colour
from scorewatch.operators.histograms import bucket_quantile
from scorewatch.operators.service import (
    WINDOW_SECONDS,
    error_color,
    error_rate,
    latency_quantiles,
)
from scorewatch.operators.timeseries import AlertRule, label, aggregate_series_windows

HOUR_SECONDS = 3600
LATENCY_BUCKETS = "model_prediction_latency_seconds_bucket"

# The lookback window, in seconds, of each rate chart.
RATE_RANGES = {
    60: ("api_requests_total",),
    300: ("model_predictions_total", "model_propensity_score_bucket"),
}

DRIFT_ALERTS = (
    AlertRule("score_warning", "monitor_drift_score", 0.1),
    AlertRule("score_critical", "monitor_drift_score", 0.3),
    AlertRule("many_features", "monitor_drifted_features", 5),
)

_BOUND_PATTERN = text(r"\A([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|\+Inf)\z")
_LATENCY_BOUND = f"if(metric = {text(LATENCY_BUCKETS)}, try_cast(regexp_substr({label('le')}, {_BOUND_PATTERN}) AS double), NULL)"
# Aggregate one row per bucket bound into a histogram per window. The array size is limited to the number of bounds.
_HISTOGRAM = {
    "buckets": "array_sort(collect_list(if(le IS NULL, NULL, struct(le, count))))",
    "observations": "coalesce(sum(if(le = double('inf'), count, NULL)), 0D)",
}


def _increase_of(metric: str) -> str:
    return f"sum(if(metric = {text(metric)}, increase, 0D))"


def scraped_latency_quantiles(samples: DataFrame) -> DataFrame:
    """Compute prediction latency quantiles per five-minute window from the bucket counters of all processes."""
    return (
        aggregate_series_windows(
            samples.filter(samples.metric == LATENCY_BUCKETS), WINDOW_SECONDS
        )
        .groupBy("window_start", *aliased_columns(le=_LATENCY_BOUND))
        .agg(*aliased_columns(count="sum(increase)"))
        .filter("le IS NOT NULL")
        .groupBy("window_start")
        .agg(*aliased_columns(**_HISTOGRAM))
        .selectExpr("window_start", "observations", *latency_quantiles("buckets"))
    )


def mean_scores(samples: DataFrame) -> DataFrame:
    """Compute the mean score per process and five-minute window from the increase in its sum and count counters."""
    counters = {
        "score_sum": "model_propensity_score_sum",
        "score_count": "model_propensity_score_count",
    }
    return (
        aggregate_series_windows(
            samples.filter(samples.metric.isin(*counters.values())), WINDOW_SECONDS
        )
        .groupBy("instance_name", "label_text", "window_start")
        .agg(
            *aliased_columns(
                **{column: _increase_of(metric) for column, metric in counters.items()}
            )
        )
        .selectExpr("*", "try_divide(score_sum, score_count) AS mean_score")
    )


def service_panels(samples: DataFrame) -> DataFrame:
    """Return request count, p95 latency, error rate and model version per five-minute window, with status colours."""
    counters = {
        "requests": "api_requests_total",
        "errors": "model_prediction_errors_total",
        "predictions": "model_predictions_total",
    }
    service_samples = samples.filter(
        "startswith(metric, 'api_') OR startswith(metric, 'model_')"
    )
    bucket_totals = (
        aggregate_series_windows(service_samples, WINDOW_SECONDS)
        .groupBy("window_start", *aliased_columns(le=_LATENCY_BOUND))
        .agg(
            *aliased_columns(
                **{column: _increase_of(metric) for column, metric in counters.items()}
            ),
            *aliased_columns(
                count="sum(increase)",
                version="max(if(metric = 'model_version_info', last_value, NULL))",
            ),
        )
    )
    window_totals = bucket_totals.groupBy("window_start").agg(
        *aliased_columns(
            **{column: f"sum({column})" for column in counters},
            **_HISTOGRAM,
            model_version="max(version)",
        )
    )
    return window_totals.selectExpr(
        "window_start",
        "requests",
        f"{status_colour('requests', 100, 1000)} AS requests_color",
        f"{bucket_quantile('buckets', 'observations', 0.95)} AS latency_p95",
        f"{status_colour('latency_p95', 0.5, 1)} AS latency_color",
        f"{error_rate('errors', 'predictions')} AS error_rate",
        f"{error_color('error_rate')} AS error_color",
        "model_version",
    )


def drift_panels(samples: DataFrame) -> DataFrame:
    """Return each monitor's hourly drift status, score, drifted features and analysis count, with status colours."""

    def latest_value_expr(metric: str) -> str:
        return f"max(if(metric = {text(metric)}, struct(last_at, last_value), NULL)).last_value"

    drifted_feature_expr = f"if(metric = 'monitor_feature_drift' AND last_value = 1, {label('feature_name')}, NULL)"
    hourly_metrics = (
        aggregate_series_windows(
            samples.filter("startswith(metric, 'monitor_')"), HOUR_SECONDS
        )
        .groupBy("instance_name", *aliased_columns(hour_start="window_start"))
        .agg(
            *aliased_columns(
                detected=latest_value_expr("monitor_drift_detected"),
                drift_score=latest_value_expr("monitor_drift_score"),
                drifted_count=latest_value_expr("monitor_drifted_features"),
                drifted_features=f"array_sort(collect_set({drifted_feature_expr}))",
                analyses=_increase_of("monitor_analyses_total"),
            )
        )
    )
    return hourly_metrics.selectExpr(
        "instance_name",
        "hour_start",
        "CASE detected WHEN 0 THEN 'NO DRIFT' WHEN 1 THEN 'DRIFT DETECTED' END AS drift_status",
        "drift_score",
        f"{status_colour('drift_score', 0.1, 0.3)} AS score_color",
        "drifted_count",
        f"{status_colour('drifted_count', 3, 8)} AS count_color",
        "drifted_features",
        "analyses",
    )
