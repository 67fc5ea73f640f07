"""Operators for scraped metric series: counter increases, rates, latest values and alerts.

Samples may be heavily skewed towards one series, so no window over the samples spans a whole series. Samples are
ordered within short clock-aligned blocks, and only one summary row per block is ordered across blocks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scorewatch.functions.columns import (
    is_finite,
    aliased_columns,
    number,
    over,
    inline_rows,
    text,
)
from scorewatch.functions.times import (
    MICROS_PER_SECOND,
    period_no,
    period_start,
    seconds_between,
)
from scorewatch.operators.lookups import join_lookup
from scorewatch.operators.ordering import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME
from scorewatch.session import materialize

SERIES_KEYS = ("metric", "instance_name", "label_text")
COUNTER_SUFFIXES = ("_total", "_bucket", "_sum", "_count")
IS_COUNTER = " OR ".join(
    f"endswith(metric, {text(suffix)})" for suffix in COUNTER_SUFFIXES
)

BLOCK_SECONDS = 3600


@dataclass(frozen=True)
class AlertRule:
    """A threshold rule that fires while the metric's value exceeds ``limit``."""

    name: str
    metric: str
    limit: float


def label(name: str) -> str:
    """Return a SQL expression that extracts a label's value from ``label_text``, or null if the label is missing."""
    pattern = text(f'(?:^|,){name}="((?:[^"\\\\]|\\\\.)*+)"')
    return f"get(regexp_extract_all(label_text, {pattern}, 1), 0)"


def get_distinct_finite_samples(samples: DataFrame) -> DataFrame:
    """Return the deduplicated samples that have a finite value."""
    return (
        samples.filter(is_finite("sample_value"))
        .select(*SERIES_KEYS, "scraped_at", "sample_value")
        .distinct()
    )


def _counter_increase_expr(value: str, previous: str) -> str:
    """Return SQL for a counter's increase, counted from zero after a reset. The first sample has no increase."""
    return f"if({value} < {previous}, {value}, coalesce({value} - {previous}, 0D))"


def aggregate_series_windows(samples: DataFrame, window_seconds: int) -> DataFrame:
    """Compute ``samples``, ``resets``, ``increase``, ``last_value`` and ``last_at`` per series and window with a
    finite sample. An increase is attributed to the later sample's window, regardless of the gap between samples.
    """
    window_keys = [*SERIES_KEYS, "window_start"]
    with_previous = (
        get_distinct_finite_samples(samples)
        .select(
            "*",
            *aliased_columns(window_start=period_start("scraped_at", window_seconds)),
        )
        .selectExpr(
            "*", f"lag(sample_value) {over(window_keys, 'scraped_at')} AS previous"
        )
    )
    windows = with_previous.groupBy(*window_keys).agg(
        *aliased_columns(
            samples="count(*)",
            resets="count_if(sample_value < previous)",
            increase=f"sum({_counter_increase_expr('sample_value', 'previous')})",
            opening="min_by(sample_value, scraped_at)",
            last_value="max_by(sample_value, scraped_at)",
            last_at="max(scraped_at)",
        )
    )
    return windows.selectExpr(
        "*", f"lag(last_value) {over(SERIES_KEYS, 'window_start')} AS previous"
    ).selectExpr(
        *window_keys,
        "samples",
        "resets + if(opening < previous, 1, 0) AS resets",
        f"increase + {_counter_increase_expr('opening', 'previous')} AS increase",
        "last_value",
        "last_at",
    )


def trailing_rates(samples: DataFrame, window_seconds: int) -> DataFrame:
    """Compute the counter's increase and rate over the trailing ``window_seconds`` at every finite sample.

    Samples near the end of a block are replicated into the next one, so blocks can be processed independently.
    """
    block_seconds = max(BLOCK_SECONDS, 12 * window_seconds)
    sample_block = period_no("scraped_at", block_seconds)
    last_block = period_no(
        f"(scraped_at + INTERVAL {window_seconds} SECONDS)", block_seconds
    )
    block_keys = [*SERIES_KEYS, "block"]
    replicated = get_distinct_finite_samples(samples).selectExpr(
        "*",
        "unix_micros(scraped_at) AS micros",
        f"explode(sequence({sample_block}, {last_block})) AS block",
    )
    with_next = replicated.selectExpr(
        "*", f"lead(sample_value) {over(block_keys, 'micros')} AS following"
    )
    lookback = over(
        block_keys,
        "micros",
        f"RANGE BETWEEN {window_seconds * MICROS_PER_SECOND - 1} PRECEDING AND 1 PRECEDING",
    )
    return (
        with_next.selectExpr(
            *block_keys,
            "scraped_at",
            f"count(*) {lookback} + 1 AS samples",
            f"sum({_counter_increase_expr('following', 'sample_value')}) {lookback} AS increase",
            f"min(scraped_at) {lookback} AS first_at",
        )
        .filter(f"block = {sample_block}")
        .selectExpr(
            *SERIES_KEYS,
            "scraped_at",
            "samples",
            "increase",
            f"increase / {seconds_between('first_at', 'scraped_at')} AS per_second",
        )
    )


def get_latest_values(samples: DataFrame) -> DataFrame:
    """Return the latest finite value of each series, and flag the series with the highest value per metric."""
    finite_at = f"if({is_finite('sample_value')}, scraped_at, NULL)"
    latest = materialize(
        samples.groupBy(*SERIES_KEYS).agg(
            *aliased_columns(
                last_value=f"max_by(sample_value, {finite_at})",
                last_value_at=f"max({finite_at})",
                last_scraped_at="max(scraped_at)",
            )
        )
    )
    top_series = latest.filter("last_value IS NOT NULL").groupBy("metric")
    top_series = top_series.agg(
        *aliased_columns(
            top="min(struct(-last_value AS lead, instance_name, label_text))"
        )
    )
    return join_lookup(latest, top_series, ["metric"], "left").selectExpr(
        *latest.columns,
        "top.instance_name <=> instance_name AND top.label_text <=> label_text AS is_top",
    )


def alert_periods(samples: DataFrame, rules: tuple[AlertRule, ...]) -> DataFrame:
    """Return one row per run of consecutive samples that breach a rule, with its start and resolution times.

    Breaching samples are grouped by the next sample that is within the limit. That sample is looked up
    in the same block first, falling back to the summaries of later blocks.
    """
    checks = (
        {
            "rule_name": text(rule.name),
            "breach": f"if(metric = {text(rule.metric)}, sample_value > {number(rule.limit)}, NULL)",
        }
        for rule in rules
    )
    alert_keys = ["rule_name", "instance_name", "label_text"]
    block_keys = [*alert_keys, "block"]
    evaluated = (
        get_distinct_finite_samples(
            samples.filter(samples.metric.isin(*{rule.metric for rule in rules}))
        )
        .selectExpr(
            "*",
            f"{period_no('scraped_at', BLOCK_SECONDS)} AS block",
            inline_rows(*checks),
        )
        .filter("breach IS NOT NULL")
    )
    ok_at = "if(breach, NULL, scraped_at)"
    breach_at = "if(breach, scraped_at, NULL)"
    segments = (
        evaluated.selectExpr(
            "*",
            f"min({ok_at}) {over(block_keys, 'scraped_at DESC', CUMULATIVE_FRAME)} AS calm_at",
        )
        .groupBy(*block_keys, "calm_at")
        .agg(
            *aliased_columns(
                started_at=f"min({breach_at})",
                last_breach_at=f"max({breach_at})",
                samples="count_if(breach)",
                peak_value="max(if(breach, sample_value, NULL))",
            )
        )
    )
    segments = materialize(segments)
    blocks = segments.groupBy(*block_keys).agg(
        *aliased_columns(first_calm="min(calm_at)")
    )
    next_ok = blocks.selectExpr(
        *block_keys,
        f"min(first_calm) {over(alert_keys, 'block DESC', PRECEDING_ROWS_FRAME)} AS later_calm",
    )
    return (
        segments.filter("samples > 0")
        .join(next_ok, block_keys)
        .groupBy(
            *alert_keys, *aliased_columns(resolved_at="coalesce(calm_at, later_calm)")
        )
        .agg(
            *aliased_columns(
                started_at="min(started_at)",
                last_breach_at="max(last_breach_at)",
                samples="sum(samples)",
                peak_value="max(peak_value)",
            )
        )
        .select(
            *alert_keys,
            "started_at",
            "last_breach_at",
            "resolved_at",
            "samples",
            "peak_value",
        )
    )
