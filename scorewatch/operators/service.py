"""Scoring service metrics derived from the call and request logs: counters, histograms and error rates."""

from pyspark.sql import DataFrame

from scorewatch.functions.columns import (
    is_finite,
    aliased_columns,
    number,
    double_array_literal,
    inline_rows,
    text,
    string_array_literal,
    status_colour,
)
from scorewatch.functions.times import period_no
from scorewatch.operators.histograms import (
    bucket_no,
    bucket_quantile,
    cumulative_buckets,
    fixed_buckets,
)
from scorewatch.operators.ordering import running_totals
from scorewatch.schema import FEATURES
from scorewatch.session import materialize

WINDOW_SECONDS = 300

IS_PREDICT_CALL = "(http_method = 'POST' AND endpoint = '/predict')"
IS_PREDICTION = f"({IS_PREDICT_CALL} AND status = 200)"
# Error type by HTTP status code for prediction calls.
PREDICT_ERRORS = {400: "bad_input", 500: "inference_error", 503: "model_not_loaded"}
ERROR_TYPE = (
    f"CASE WHEN {IS_PREDICT_CALL} THEN CASE status "
    + " ".join(
        f"WHEN {status} THEN {text(error)}" for status, error in PREDICT_ERRORS.items()
    )
    + " END WHEN http_method = 'POST' AND endpoint = '/model/reload' AND status = 500 THEN 'model_load_error' END"
)
VERSION_LABEL = "coalesce(model_version, 'unknown')"

# The upper bounds of the histogram buckets.
REQUEST_LATENCY_BOUNDS = (0.01, 0.05, 0.1, 0.5, 1, 2, 5, 10)
PREDICTION_LATENCY_BOUNDS = (0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1)
SCORE_BOUNDS = tuple(i / 10 for i in range(11))
FEATURE_BOUNDS = tuple(-3 + 6 * i / 19 for i in range(20))

LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Added to the error rate's denominator to avoid division by zero when there is no traffic.
IDLE_RATE = 0.0001


def error_rate(errors: str, predictions: str) -> str:
    """Build the error rate expression from the per-second rates of a five-minute window."""
    errors_per_sec, predictions_per_sec = (
        f"{count} / {number(WINDOW_SECONDS)}" for count in (errors, predictions)
    )
    return f"({errors_per_sec}) / ({errors_per_sec} + {predictions_per_sec} + {number(IDLE_RATE)})"


def error_color(rate: str) -> str:
    return status_colour(rate, 0.01, 0.05)


def latency_quantiles(buckets: str) -> list[str]:
    """Build latency quantile expressions from an array of cumulative buckets and the ``observations`` column."""
    return [
        f"{bucket_quantile(buckets, 'observations', q)} AS {name}"
        for name, q in LATENCY_QUANTILES.items()
    ]


def _deduplicate_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate calls. Only ``call_id`` and the given columns are shuffled, after map-side deduplication."""
    return calls.selectExpr("call_id", *columns).distinct()


def call_counters(calls: DataFrame) -> DataFrame:
    """Count requests, predictions and errors by their pipe-delimited labels."""
    labels = ("http_method", "endpoint", "status", "model_name", "model_version")
    call_counts = (
        _deduplicate_calls(calls, *labels)
        .groupBy(*labels)
        .agg(*aliased_columns(calls="count(*)"))
    )
    counters = {
        "api_requests_total": "concat_ws('|', http_method, endpoint, string(status))",
        "model_predictions_total": f"if({IS_PREDICTION}, model_name || '|' || {VERSION_LABEL}, NULL)",
        "model_prediction_errors_total": f"model_name || '|' || {ERROR_TYPE}",
    }
    return (
        call_counts.selectExpr(
            "calls",
            inline_rows(
                *(
                    {"metric": text(name), "labels": expr}
                    for name, expr in counters.items()
                )
            ),
        )
        .filter("labels IS NOT NULL")
        .groupBy("metric", "labels")
        .agg(*aliased_columns(total="sum(calls)"))
    )


def call_histograms(calls: DataFrame) -> DataFrame:
    """Build cumulative histograms of request latency, prediction latency and score in a single pass."""
    route = "http_method || '|' || endpoint"
    model = f"if({IS_PREDICTION}, model_name, NULL)"
    histogram_specs = {
        "api_request_latency_seconds": (
            "route",
            "latency_seconds",
            REQUEST_LATENCY_BOUNDS,
        ),
        "model_prediction_latency_seconds": (
            "model",
            "prediction_seconds",
            PREDICTION_LATENCY_BOUNDS,
        ),
        "model_propensity_score": ("model", "propensity_score", SCORE_BOUNDS),
    }
    observation_exprs = (
        {
            "metric": text(metric),
            "labels": labels,
            "value": value,
            "bucket": bucket_no(value, bounds),
        }
        for metric, (labels, value, bounds) in histogram_specs.items()
    )
    observations = (
        _deduplicate_calls(
            calls,
            f"{route} AS route",
            f"{model} AS model",
            *(spec[1] for spec in histogram_specs.values()),
        )
        .selectExpr(inline_rows(*observation_exprs))
        .filter(f"labels IS NOT NULL AND {is_finite('value')}")
    )
    cases = " ".join(
        f"WHEN {text(metric)} THEN {double_array_literal(spec[2])}"
        for metric, spec in histogram_specs.items()
    )
    max_num_bounds = max(len(spec[2]) for spec in histogram_specs.values())
    return cumulative_buckets(
        observations, ["metric", "labels"], f"CASE metric {cases} END", max_num_bounds
    )


def request_value_histograms(requests: DataFrame) -> DataFrame:
    """Build a histogram of raw values per feature name from well-formed scoring requests."""
    valid_requests = requests.filter(
        f"size(features) = {len(FEATURES)} AND size(array_compact(features)) = size(features)"
    )
    names_expr = (
        f"if(size(feature_names) > 0, slice(feature_names, 1, {len(FEATURES)}), NULL)"
    )
    feature_values = (
        valid_requests.selectExpr("request_id", "features", f"{names_expr} AS names")
        .distinct()
        .selectExpr(
            "features",
            f"posexplode(coalesce(names, {string_array_literal(FEATURES)})) AS (i, feature_name)",
        )
        .selectExpr("feature_name", "features[i] AS value")
        .filter(f"feature_name IS NOT NULL AND {is_finite('value')}")
    )
    return fixed_buckets(feature_values, ["feature_name"], FEATURE_BOUNDS)


def error_timeline(calls: DataFrame) -> DataFrame:
    """Return request, prediction and error counts and the error rate per five-minute window, zero-filling gaps."""
    counts = materialize(
        _deduplicate_calls(
            calls,
            f"{period_no('called_at', WINDOW_SECONDS)} AS window_no",
            f"{IS_PREDICTION} AS predicted",
            f"({ERROR_TYPE}) IS NOT NULL AS failed",
        )
        .groupBy("window_no")
        .agg(
            *aliased_columns(
                requests="count(*)",
                predictions="count_if(predicted)",
                errors="count_if(failed)",
            )
        )
    )
    first_window, last_window = counts.selectExpr(
        "coalesce(min(window_no), 0)", "coalesce(max(window_no), -1)"
    ).first()
    time_spine = calls.sparkSession.range(first_window, last_window + 1).toDF(
        "window_no"
    )
    filled_counts = materialize(time_spine.join(counts, "window_no", "left").fillna(0))
    return running_totals(
        filled_counts, [], "window_no", ["predictions", "errors"]
    ).selectExpr(
        f"timestamp_seconds(window_no * {WINDOW_SECONDS}) AS window_start",
        "requests",
        "predictions",
        "errors",
        f"{error_rate('errors', 'predictions')} AS error_rate",
        "cum_predictions",
        "cum_errors",
    )
