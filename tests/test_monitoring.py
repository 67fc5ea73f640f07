"""Brute-force checks for drift jobs with no SQL reference result, and tests of persisted analysis outputs."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from scorewatch.operators.distributions import compare, compare_groups
from scorewatch.operators.features import SHIFTED_FEATURES, shifted_features
from scorewatch.plans import capturing, monitoring
from scorewatch.schema import FEATURES
from scorewatch.sources.tables import read_split, read_table
from scorewatch.sources.workspace import Workspace
from tests.odd_tables import START
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_captured_rows,
    cdf_distances,
    sorted_finite_values,
    expected_rows,
    collect_rows,
    read_split_rows,
    read_rows,
    write_tables,
)


def test_grouped_comparison_matches_individual_comparisons(spark, odd_dir):
    reference_df = read_split(spark, odd_dir, "valid")
    traffic_df = read_table(spark, odd_dir, "captures").selectExpr(
        "*", "least(capture_id % 200, 3) AS part"
    )
    actual = collect_by_key(
        compare_groups(reference_df, traffic_df, "part", range(4)), "part", "feature"
    )

    valid_rows = read_split_rows(odd_dir, "valid")
    captured_rows = read_captured_rows(odd_dir)
    for (group_id, feature), row in actual.items():
        group_rows = [
            capture
            for capture in captured_rows
            if min(capture["capture_id"] % 200, 3) == group_id
        ]
        ref_values = sorted_finite_values(valid_rows, feature)
        cur_values = sorted_finite_values(group_rows, feature)
        assert (row["reference_count"], row["current_count"]) == (
            len(ref_values),
            len(cur_values),
        )
        if len(ref_values) and len(cur_values):
            assert (row["largest_gap"], row["area"]) == pytest.approx(
                cdf_distances(ref_values, cur_values), rel=1e-9, abs=1e-12
            )

    metrics = (
        "distinct_values",
        "unseen_values",
        "divergence",
        "chi_square",
        "ref_std_pop",
    )
    for expected in collect_rows(
        compare(reference_df, traffic_df.filter("part = 0")).filter(
            "reference_count * current_count > 0"
        )
    ):
        assert [actual[0, expected["feature"]][m] for m in metrics] == pytest.approx(
            [expected[m] or 0 for m in metrics]
        )


def test_nightly_reports_match_point_in_time_analysis(
    spark, odd_dir, out_dir, tmp_path
):
    monitoring.drift_report_catalog(spark, odd_dir, out_dir, window=120)
    reports = collect_by_key(
        monitoring.drift_report_catalog(spark, odd_dir, out_dir), "recency"
    )
    assert sorted(reports) == [1, 2, 3, 4, 5, 6]
    for recency, report in reports.items():
        report_time = START + timedelta(days=7 - recency, hours=2)
        prior_captures = [
            row
            for row in read_rows(odd_dir, "captures")
            if row["received_at"] < report_time
        ]
        [expected] = expected_rows(
            write_tables(tmp_path / str(recency), odd_dir, captures=prior_captures),
            "analyze_drift",
        )
        for name in (
            "current_samples",
            "drifted_count",
            "drift_score",
            "drift_detected",
        ):
            assert report[name] == pytest.approx(expected[name])
        assert report["created_at"] == report_time
        assert (
            report["url"]
            == f"/reports/{report['report_name']}"
            == f"/reports/drift_report_{report_time:%Y%m%d}_020000"
        )
        assert report["size_kb"] > 1


def test_no_nightly_report_without_traffic(spark, empty_dir):
    assert monitoring.drift_report_catalog(spark, empty_dir).count() == 0


def test_monitor_metrics_track_nightly_analysis_count_and_duration(
    spark, odd_dir, empty_dir
):
    buckets = collect_rows(
        monitoring.monitor_metrics(spark, odd_dir).orderBy("bucket_no")
    )
    assert [row["upper_bound"] for row in buckets] == [0.1, 0.5, 1, 2, 5, 10, 30, None]
    mean_duration = buckets[0]["duration_sum"] / 6
    last_analysis = START + timedelta(days=6, hours=2)
    for row in buckets:
        assert (row["analyses_total"], row["captures_total"], row["last_analysis"]) == (
            6,
            800,
            last_analysis,
        )
        assert row["cum_count"] == (
            6 if 0 < mean_duration <= (row["upper_bound"] or math.inf) else 0
        )
    assert [
        row[2:] for row in monitoring.monitor_metrics(spark, empty_dir).collect()
    ] == [(0, 0, 0, 0, None)] * 8


def test_analysis_writes_report_gauges_and_journal_entry(spark, odd_dir, out_dir):
    result = monitoring.analyze_drift(spark, odd_dir, out_dir, window=None).first()
    workspace = Workspace(spark, odd_dir, out_dir)
    assert result.current_samples == 800
    report = workspace.journal("reports", "json").read().first()
    assert (len(report.tests), len(report.column_summaries)) == (
        len(FEATURES),
        2 * len(FEATURES),
    )
    assert (
        monitoring.list_reports(spark, odd_dir, out_dir).first().report_name
        == report.report_name
    )
    assert_same_rows(
        workspace.snapshot("gauges").read(), expected_rows(odd_dir, "drift_gauges")
    )
    assert workspace.journal("analyses").read().first().seconds > 0


def test_analysis_is_skipped_with_too_few_captures(spark, odd_dir, out_dir):
    result = monitoring.analyze_drift(spark, odd_dir, out_dir, window=99).first()
    assert (result.status, result.current_samples, result.drift_score) == (
        "too_few_samples",
        99,
        None,
    )
    assert monitoring.list_reports(spark, odd_dir, out_dir).count() == 0


def test_inject_drift_changes_only_shifted_features(spark, odd_dir):
    test_rows = read_split_rows(odd_dir, "test")
    shifted_rows = collect_rows(
        shifted_features(read_split(spark, odd_dir, "test").repartition(3))
    )
    for feature, row in collect_by_key(
        monitoring.inject_drift(spark, odd_dir), "feature"
    ).items():
        before = sorted_finite_values(test_rows, feature)
        after = sorted_finite_values(shifted_rows, feature)
        assert (row["shifted"], row["value_count"], len(after)) == (
            feature in SHIFTED_FEATURES,
            *[len(before)] * 2,
        )
        if not row["shifted"]:
            assert np.array_equal(before, after) and row["normed_distance"] == 0
            continue
        stddev = before.std(ddof=1)
        tolerance = 6 * stddev / math.sqrt(len(before))
        assert row["mean_after"] == pytest.approx(2.5 * before.mean(), abs=tolerance)
        assert row["std_after"] == pytest.approx(
            stddev * math.sqrt(7.25), abs=tolerance
        )
        assert row["normed_distance"] == pytest.approx(
            cdf_distances(before, after)[1] / before.std()
        )


def test_drift_alarm_distinguishes_normal_from_shifted_traffic(spark, large_dir):
    scenarios = collect_by_key(
        monitoring.rehearse_drift_alarm(spark, large_dir), "scenario"
    )
    assert (
        scenarios["normal"]["drift_score"] < 0.1
        and scenarios["shifted"]["drift_score"] > 0.3
    )
    assert set(SHIFTED_FEATURES) <= set(scenarios["shifted"]["drifted_features"])


def test_reference_sample_is_uniform_deterministic_and_used_in_analysis(
    spark, large_dir, out_dir, tmp_path
):
    sample = collect_by_key(
        capturing.sample_reference(spark, large_dir, out_dir), "customer_id"
    )
    valid_rows = sorted(
        read_split_rows(large_dir, "valid"), key=lambda row: row["customer_id"]
    )
    is_sampled = np.array([row["customer_id"] in sample for row in valid_rows])
    assert is_sampled.sum() == len(sample) == 500
    assert all(20 <= decile.sum() <= 85 for decile in np.array_split(is_sampled, 10))

    reordered_dir = write_tables(tmp_path / "reordered", card_features=valid_rows[::-1])
    assert (
        collect_by_key(capturing.sample_reference(spark, reordered_dir), "customer_id")
        == sample
    )
    assert (
        monitoring.analyze_drift(spark, large_dir, out_dir).first().reference_samples
        == 500
    )


def test_draw_requests_samples_test_rows_uniformly_and_deterministically(
    spark, odd_dir, empty_dir, tmp_path
):
    test_rows_by_id = {
        row["customer_id"]: row for row in read_split_rows(odd_dir, "test")
    }
    num_draws = 100 * len(test_rows_by_id)
    requests = collect_by_key(
        monitoring.draw_requests(spark, odd_dir, draws=num_draws), "request_id"
    )
    assert sorted(requests) == list(range(1, num_draws + 1))
    draw_counts = Counter(request["customer_id"] for request in requests.values())
    assert (
        set(draw_counts) == set(test_rows_by_id)
        and 50 < min(draw_counts.values()) <= max(draw_counts.values()) < 150
    )
    for request in requests.values():
        expected = np.array(
            [test_rows_by_id[request["customer_id"]][name] for name in FEATURES], float
        )
        assert np.array_equal(request["features"], expected, equal_nan=True)

    reordered_dir = write_tables(
        tmp_path, card_features=list(test_rows_by_id.values())[::-1]
    )
    rerun_requests = collect_by_key(
        monitoring.draw_requests(spark, reordered_dir), "request_id"
    )
    assert len(rerun_requests) == len(test_rows_by_id)
    assert all(
        request["customer_id"] == requests[i]["customer_id"]
        for i, request in rerun_requests.items()
    )
    assert monitoring.draw_requests(spark, empty_dir, draws=5).count() == 0
