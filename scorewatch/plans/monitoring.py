"""Drift monitoring jobs that compare captured traffic with the reference dataset.

The reference is the workspace's stored snapshot, falling back to the validation split. The traffic is
``captures`` plus any additional rows in the workspace's production table. Keys must match exactly, retries
are not deduplicated, and only finite values are compared.
"""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions.columns import (
    aliased_columns,
    number,
    double_array_literal,
    string_array_literal,
)
from scorewatch.functions.times import DAY_SECONDS, period_no, utc_day
from scorewatch.operators import captures, drift, shared_columns, sketches
from scorewatch.operators.distributions import (
    compare,
    compare_categories,
    compare_groups,
    to_column_summaries,
)
from scorewatch.operators.features import (
    SEED,
    SHIFT_STRENGTH,
    SHIFTED_FEATURES,
    sample_with_replacement,
    shifted_features,
)
from scorewatch.operators.histograms import paired_histograms
from scorewatch.plans.analysis import (
    CATALOG_SCHEMA,
    MIN_SAMPLES,
    REPORT_NAME,
    TEST_COLUMNS,
    TEST_SCHEMA,
    WINDOW_ROWS,
    Analysis,
    analyse,
    analyse_newest,
    catalog,
    concluded,
    publish,
    refusal,
)
from scorewatch.schema import BINARY_FEATURES, FEATURES, NUMERIC_FEATURES
from scorewatch.session import run_concurrently, materialize, create_local_df
from scorewatch.sources import uploads
from scorewatch.sources.tables import read_split
from scorewatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

NIGHTLY_HOUR = 2
CHART_BINS = 30
# Bucket upper bounds, in seconds, for the analysis duration histogram.
DURATION_BOUNDS = (0.1, 0.5, 1, 2, 5, 10, 30)
GAUGE_SCHEMA = "metric string, feature_name string, gauge_value double"


def _load_reference_and_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> list[DataFrame]:
    workspace = Workspace(spark, data_dir, out_dir)
    return run_concurrently(spark, workspace.reference, workspace.traffic)


def _run_daily_drift_tests(
    reference: DataFrame, traffic: DataFrame, day: str, size: str
) -> DataFrame:
    """Run the selected drift test per feature and ``day`` value, adding the day's row count as column ``size``."""
    daily_counts = dict(traffic.groupBy(day).count().collect())
    tests = drift.with_chosen_test(
        compare_groups(reference, traffic, day, sorted(daily_counts))
    )
    return tests.join(
        create_local_df(
            traffic.sparkSession, daily_counts.items(), f"{day} int, {size} bigint"
        ),
        day,
    )


def analyze_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: int | None = WINDOW_ROWS,
    drift_share: float = drift.DRIFT_SHARE,
) -> DataFrame:
    """Test the latest ``window`` captures (None for all) for drift against the reference.

    Drift is detected once ``drift_share`` of the features drift. Appends a report with per-feature tests and
    column summaries to ``reports``, overwrites ``gauges`` and records the run in ``analyses``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    analysis = analyse_newest(workspace, window, drift_share)
    publish(workspace, analysis, drift_share)
    return analysis.outcome(spark)


def list_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the drift reports stored in the workspace, newest first."""
    reports = Workspace(spark, data_dir, out_dir).journal("reports", "json")
    return catalog(reports.read_with_sizes(CATALOG_SCHEMA))


def column_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every feature in the reference and in all captured traffic, with exact quartiles."""
    reference, traffic = _load_reference_and_traffic(spark, data_dir, out_dir)
    return to_column_summaries(
        *run_concurrently(
            spark, lambda: compare(reference, traffic), reference.count, traffic.count
        )
    )


def column_summary_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile reference and traffic features in a single scan, with approximate quartiles and distinct counts."""
    return sketches.approx_summaries(
        *_load_reference_and_traffic(spark, data_dir, out_dir)
    )


def match_capture_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which feature names the reference and captured traffic share, and which are missing or unknown."""
    workspace = Workspace(spark, data_dir, out_dir)
    return captures.column_coverage(workspace.reference(), workspace.keyed_traffic())


def daily_missing_ratios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each feature's daily missing-value ratio in the captured traffic."""
    traffic = Workspace(spark, data_dir, out_dir).traffic()
    return captures.missing_ratios(
        traffic.select("*", *aliased_columns(capture_date=utc_day("received_at"))),
        ["capture_date"],
    )


def drift_ks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test every numeric feature for drift with the two-sample Kolmogorov-Smirnov test."""
    return drift.kolmogorov_smirnov(
        compare(
            *_load_reference_and_traffic(spark, data_dir, out_dir), NUMERIC_FEATURES
        )
    )


def drift_wasserstein(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute every numeric feature's Wasserstein distance, normalized by the reference standard deviation."""
    return drift.wasserstein(
        compare(
            *_load_reference_and_traffic(spark, data_dir, out_dir), NUMERIC_FEATURES
        )
    )


def drift_chi_square(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a chi-square test of each binary feature against the reference proportions, including invalid codes."""
    return drift.chi_square(
        compare_categories(
            *_load_reference_and_traffic(spark, data_dir, out_dir), BINARY_FEATURES
        )
    )


def drift_jensen_shannon(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure each binary feature's drift as the Jensen-Shannon distance between its category distributions."""
    return drift.jensen_shannon(
        compare_categories(
            *_load_reference_and_traffic(spark, data_dir, out_dir), BINARY_FEATURES
        )
    )


def drift_proportion_z(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a z-test for a change in the proportion of ones in each binary feature."""
    return drift.proportion_z(*_load_reference_and_traffic(spark, data_dir, out_dir))


def drift_distances_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Screen high-volume traffic for numeric drift with approximate KS and Wasserstein distances."""
    return sketches.approx_distances(
        *_load_reference_and_traffic(spark, data_dir, out_dir)
    )


def drift_by_feature(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the appropriate drift test for each feature and run it on all captured traffic."""
    tests = drift.with_chosen_test(
        compare(*_load_reference_and_traffic(spark, data_dir, out_dir))
    )
    return tests.select(*TEST_COLUMNS[:3], "distinct_values", *TEST_COLUMNS[3:])


def drift_distributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bins: int = CHART_BINS,
) -> DataFrame:
    """Compute every feature's histogram for the reference and for all captured traffic, using shared bins."""
    return paired_histograms(
        *_load_reference_and_traffic(spark, data_dir, out_dir),
        FEATURES,
        bins,
        drift.MAX_CATEGORIES,
    )


def _load_keyed_reference_and_traffic(workspace: Workspace) -> list[DataFrame]:
    """Load the latest valid reference upload and all single and batch captures, preserving every feature key."""
    raw_uploads = workspace.delivered("monitor_uploads")

    def load_reference() -> DataFrame:
        reference_uploads, records = uploads.parse_uploads(
            raw_uploads, uploads.REFERENCE_ENDPOINT
        )
        return materialize(
            uploads.parse_keyed_records(
                records.filter(
                    records.upload_id == uploads.get_latest_upload_id(reference_uploads)
                )
            )
        )

    def load_traffic() -> DataFrame:
        batch_uploads, records = uploads.parse_uploads(
            raw_uploads, uploads.BATCH_ENDPOINT
        )
        uploaded_captures = materialize(
            captures.to_feature_map_schema(
                uploads.parse_keyed_records(records), captures.UPLOADED
            )
        )
        existing_traffic = workspace.keyed_traffic()
        stored_batch_captures = existing_traffic.filter("upload_id IS NOT NULL").join(
            batch_uploads, "upload_id", "left_anti"
        )
        return uploaded_captures.unionByName(
            existing_traffic.filter("upload_id IS NULL")
        ).unionByName(stored_batch_captures)

    return run_concurrently(workspace.spark, load_reference, load_traffic)


def drift_on_shared_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: int | None = None,
) -> DataFrame:
    """Test single and batch captures against the uploaded reference on every shared numeric column.

    Returns one row per key in the reference records; ``status`` gives the reason for any skipped column.
    ``window`` limits the traffic to its latest records. Writes a report and gauges like ``analyze_drift``.
    If there is no reference or too little traffic, the result is empty and ``analyses`` records the reason.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    start = time.monotonic()
    reference, traffic = _load_keyed_reference_and_traffic(workspace)
    if window is not None:
        traffic = materialize(captures.latest_captures(traffic, window))
    column_statuses, *row_counts = run_concurrently(
        spark,
        lambda: materialize(shared_columns.column_statuses(reference, traffic)),
        reference.count,
        traffic.count,
    )
    if analysis := refusal(*row_counts):
        column_statuses = column_statuses.limit(0)
    elif compared_columns := sorted(
        row.column_name
        for row in column_statuses.filter("status = 'compared'").collect()
    ):
        analysis = concluded(
            shared_columns.select_drift_tests(reference, traffic, compared_columns),
            row_counts,
            start,
        )
    else:
        analysis = Analysis("no_shared_columns", *row_counts)
    publish(workspace, analysis)

    tests = analysis.features
    if tests is None:
        log.error("cannot check drift: %s", analysis.status)
        tests = create_local_df(spark, [], TEST_SCHEMA)
    results = column_statuses.join(
        tests.selectExpr("feature AS column_name", *TEST_COLUMNS[1:]),
        "column_name",
        "left",
    )
    return results.withColumn("drift_score", F.lit(analysis.drift_score).cast("double"))


def drift_gauges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Analyse all captured traffic and overwrite ``gauges``, the table that dashboards and alerts read.

    If there is nothing to analyse, the result is empty and the existing gauges are left unchanged.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    analysis = analyse_newest(workspace, window=None)
    if analysis.features is None:
        return create_local_df(spark, [], GAUGE_SCHEMA)
    return workspace.snapshot("gauges").write(
        drift.to_gauge_rows(analysis.features, analysis.current_samples)
    )


def daily_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the drift timeline from each day's full traffic. Days with too few captures get null results."""
    reference, traffic = _load_reference_and_traffic(spark, data_dir, out_dir)
    traffic = traffic.select(
        "*", *aliased_columns(day=f"int({period_no('received_at', DAY_SECONDS)})")
    )
    return _run_daily_drift_tests(
        reference, traffic, "day", "capture_count"
    ).selectExpr(
        "date_from_unix_date(day) AS capture_date",
        "feature",
        "capture_count",
        "current_count",
        *(
            f"if(capture_count >= {MIN_SAMPLES}, {name}, NULL) AS {name}"
            for name in TEST_COLUMNS[3:]
        ),
    )


def drift_report_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: int = WINDOW_ROWS,
) -> DataFrame:
    """Replay the nightly 02:00 UTC drift check over the full history and list its reports, newest first.

    Writes one JSON report with per-feature tests to ``nightly_reports`` for each night with enough
    captures. A rerun overwrites all of them.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    reference = workspace.reference()
    windows = captures.nightly_check_windows(workspace.traffic(), window, NIGHTLY_HOUR)
    tests = _run_daily_drift_tests(reference, windows, "check_day", "current_samples")
    tests = tests.filter(
        f"current_samples >= {MIN_SAMPLES} AND {not reference.isEmpty()}"
    )
    detail_aggs = aliased_columns(
        tests=f"array_sort(collect_list(struct({', '.join(TEST_COLUMNS)})))"
    )
    reports = (
        drift.summarize_drift(tests, ["check_day", "current_samples"], also=detail_aggs)
        .selectExpr(
            f"timestamp_seconds(bigint(check_day) * {DAY_SECONDS} + {NIGHTLY_HOUR} * 3600) AS created_at",
            "*",
        )
        .drop("check_day")
        .selectExpr("*", f"{REPORT_NAME} AS report_name")
    )
    reports_table = workspace.snapshot("nightly_reports", "json")
    reports_table.write(reports, partition_by=["report_name"])
    return catalog(reports_table.read_with_sizes(CATALOG_SCHEMA))


def monitor_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run and time the nightly checks, and return the monitor's own counters and duration histogram.

    The checks run as one batch, so the elapsed time is split evenly among them. Each is recorded in
    ``nightly_analyses``. The result has one row per cumulative bucket and overwrites ``monitor_metrics``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    start = time.monotonic()
    reports = drift_report_catalog(spark, data_dir, workspace.root)
    seconds_per_check = (time.monotonic() - start) / max(reports.count(), 1)
    analyses = workspace.snapshot("nightly_analyses").write(
        reports.select(
            "created_at", *aliased_columns(seconds=number(seconds_per_check))
        )
    )
    bucket_counts_sql = ", ".join(
        f"count_if(seconds <= {number(bound)})" for bound in DURATION_BOUNDS
    )
    total_aggs = aliased_columns(
        duration_sum="coalesce(sum(seconds), 0D)",
        analyses_total="count(*)",
        captures_total=f"{workspace.traffic().count()}L",
        last_analysis="max(created_at)",
    )
    summary = analyses.agg(
        *total_aggs, *aliased_columns(counts=f"array({bucket_counts_sql}, count(*))")
    )
    bounds_sql = f"array_append({double_array_literal(DURATION_BOUNDS)}, NULL)"
    buckets = summary.selectExpr(
        f"posexplode({bounds_sql}) AS (bucket_no, upper_bound)", "*"
    )
    metrics = buckets.selectExpr(
        "bucket_no",
        "upper_bound",
        "counts[bucket_no] AS cum_count",
        *summary.columns[:-1],
    )
    return workspace.snapshot("monitor_metrics").write(metrics)


def inject_drift(
    spark: SparkSession, data_dir: str, *, strength: float = SHIFT_STRENGTH
) -> DataFrame:
    """Inject synthetic drift into ten features of the test split and measure the shift in every feature."""
    test_df = read_split(spark, data_dir, "test")
    is_shifted = f"array_contains({string_array_literal(SHIFTED_FEATURES)}, feature)"
    return compare(test_df, shifted_features(test_df, strength)).selectExpr(
        "feature",
        f"{is_shifted} AS shifted",
        "reference_count AS value_count",
        "ref_mean AS mean_before",
        "ref_std AS std_before",
        f"if({is_shifted}, cur_mean, ref_mean) AS mean_after",
        f"if({is_shifted}, cur_std, ref_std) AS std_after",
        f"if({is_shifted}, {drift.NORMED_AREA}, 0D) AS normed_distance",
    )


def rehearse_drift_alarm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strength: float = SHIFT_STRENGTH,
) -> DataFrame:
    """Simulate normal and shifted traffic from the test split to check that the monitor distinguishes them.

    Returns one analysis per scenario. The drift score should be low for ``normal`` and high for ``shifted``.
    """
    reference = Workspace(spark, data_dir, out_dir).reference()
    test_df = read_split(spark, data_dir, "test")
    normal_analysis, shifted_analysis = run_concurrently(
        spark,
        lambda: analyse(reference, test_df),
        lambda: analyse(reference, shifted_features(test_df, strength)),
    )
    return (
        normal_analysis.outcome(spark)
        .selectExpr("'normal' AS scenario", "*")
        .union(shifted_analysis.outcome(spark).selectExpr("'shifted' AS scenario", "*"))
    )


def draw_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    draws: int | None = None,
    strength: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample scoring requests from the test split with replacement, to test serving without real traffic.

    Generates ``draws`` requests, by default as many as there are test rows. If ``strength`` is set, features are
    shifted as in ``inject_drift``. Writes ``drawn_requests`` with the ``predict_requests`` schema.
    """
    test_df = read_split(spark, data_dir, "test")
    sampled_df = sample_with_replacement(
        test_df if strength is None else shifted_features(test_df, strength, seed),
        draws,
        seed,
    )
    features_sql = ", ".join(
        f"coalesce(double({name}), double('NaN'))" for name in FEATURES
    )
    requests = sampled_df.selectExpr(
        "draw_no AS request_id",
        "current_timestamp() AS received_at",
        "customer_id",
        f"array({features_sql}) AS features",
        f"{string_array_literal(FEATURES)} AS feature_names",
    )
    written_df = (
        Workspace(spark, data_dir, out_dir).snapshot("drawn_requests").write(requests)
    )
    return written_df.select("request_id", "customer_id", "features")
