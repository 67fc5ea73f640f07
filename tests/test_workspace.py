"""Tests that jobs sharing a workspace reuse earlier outputs and still pick up all input data."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from scorewatch.operators import captures
from scorewatch.plans import dashboards
from scorewatch.session import create_local_df
from scorewatch.sources.retention import RetainedSamples
from scorewatch.sources.workspace import Workspace
from tests.odd_tables import START
from tests.support import assert_same_rows, expected_rows, write_tables


def test_traffic_window_scans_latest_parts_and_stays_exact_after_backfill(
    monkeypatch, spark, tmp_path, out_dir
):
    workspace = Workspace(spark, str(tmp_path), out_dir)
    production = workspace.journal("production")

    def append_captures(*hours: int) -> None:
        df = create_local_df(
            spark, [(hour,) for hour in hours], "capture_id long"
        ).coalesce(1)
        df = df.selectExpr("*", "timestamp_seconds(3600 * capture_id) AS received_at")
        production.append(captures.to_production_schema(df, captures.SINGLE))

    def get_window_ids(size: int) -> list[int]:
        return sorted(row.capture_id for row in workspace.traffic(size).collect())

    for hour in range(10, 22, 2):
        append_captures(hour, hour + 1)
    assert [df.count() for df in production.tails()] == [8, 12]

    scanned_counts = []
    original_arrivals_per_minute = captures.arrivals_per_minute
    monkeypatch.setattr(
        captures,
        "arrivals_per_minute",
        lambda df: scanned_counts.append(df.count())
        or original_arrivals_per_minute(df),
    )
    assert get_window_ids(3) == [19, 20, 21] and max(scanned_counts) == 8
    assert get_window_ids(9) == list(range(13, 22))

    for hour in range(4):
        append_captures(hour)
    assert get_window_ids(3) == [19, 20, 21] and len(get_window_ids(100)) == 16


def samples(*days: float) -> list[dict]:
    series = {"metric": "up", "instance_name": "a", "label_text": ""}
    return [
        series | {"scraped_at": START + timedelta(days=day), "sample_value": day}
        for day in days
    ]


def test_retention_ingests_new_samples_and_rewrites_only_changed_partitions(
    spark, tmp_path, out_dir
):
    def read_retained_values() -> list[float]:
        return sorted(
            row.sample_value
            for row in RetainedSamples(spark, f"{out_dir}/metric_samples")
            .read()
            .collect()
        )

    initial_samples = samples(0, 5.25, 5.75, 20, 20, 31)
    dashboards.expire_metric_samples(
        spark, write_tables(tmp_path / "first", metric_samples=initial_samples), out_dir
    )
    assert read_retained_values() == [5.25, 5.75, 20, 31]

    updated_dir = write_tables(
        tmp_path / "second", metric_samples=initial_samples + samples(35.5)
    )
    assert (
        dashboards.latest_samples(spark, updated_dir, out_dir).first().last_value
        == 35.5
    )
    report_df = dashboards.expire_metric_samples(spark, updated_dir, out_dir)
    assert_same_rows(report_df, expected_rows(updated_dir, "expire_metric_samples"))
    assert read_retained_values() == [5.75, 20, 31, 35.5]
    rewritten_partitions = sorted(
        path.name
        for path in Path(out_dir).glob("metric_samples/changes/0000000001~*/sample_*")
    )
    assert rewritten_partitions == ["sample_date=2025-11-06", "sample_date=2025-12-06"]

    no_samples_dir = write_tables(tmp_path / "third", metric_samples=[])
    assert not any(
        row.expired
        for row in dashboards.expire_metric_samples(
            spark, no_samples_dir, out_dir
        ).collect()
    )
    assert (
        dashboards.latest_samples(spark, no_samples_dir, out_dir).first().last_value
        == 35.5
    )
    assert read_retained_values() == [5.75, 20, 31, 35.5]
