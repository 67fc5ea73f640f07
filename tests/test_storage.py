"""Tests for job output storage: reruns, interrupted writes and round trips."""

import csv
import itertools
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from scorewatch.plans import campaign, capturing, dashboards, scoring, validation
from scorewatch.schema import SchemaError
from scorewatch.session import materialize, get_shared_folder
from scorewatch.sources import storage
from scorewatch.sources.storage import AppendTable, SnapshotTable
from scorewatch.sources.tables import read_table
from scorewatch.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_rows,
    write_tables,
)


def test_failed_write_preserves_previous_version(spark, out_dir):
    table = SnapshotTable(spark, out_dir)
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('made to fail'), id) AS id"
            )
        )
    assert SnapshotTable(spark, out_dir).read().count() == 3
    assert table.write(spark.range(5)).count() == table.read().count() == 5


def test_snapshot_cleanup_preserves_versions_from_other_writers(spark, out_dir):
    SnapshotTable(spark, out_dir).write(spark.range(1))
    table = SnapshotTable(spark, out_dir)
    for num_rows in (2, 3):
        table.write(spark.range(num_rows))
    table.discard_own_superseded(keep=1)
    assert [table.has(version) for version in range(3)] == [True, False, True]


def test_append_is_idempotent_per_label(spark, out_dir):
    table = AppendTable(spark, out_dir)
    assert table.read("id bigint").count() == 0
    for label in ("a", "b", "a"):
        table.append(spark.range(2), label)
    assert table.read().count() == 4


def test_compaction_bounds_part_count_and_preserves_parts_from_other_writers(
    monkeypatch, spark, out_dir
):
    monkeypatch.setattr(storage, "MERGED_PARTS", 2)
    AppendTable(spark, out_dir).append(spark.range(1), "part-00")
    table = AppendTable(spark, out_dir)
    for part_no in range(1, 11):
        table.append(spark.range(part_no, part_no + 1), f"part-{part_no:02d}")
        table.merge_own()
        assert sorted(
            row.id for row in AppendTable(spark, out_dir).read().collect()
        ) == list(range(part_no + 1))
    compacted_labels = {"part-01+part-04", "part-05+part-08", "part-09+part-10"}
    assert set(table.commits()) == {"part-00", *compacted_labels, "part-09", "part-10"}


def test_checkpoints_and_default_workspaces_use_shared_folder(spark, tiny_dir):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert get_shared_folder(spark) == checkpoint_dir and Workspace(
        spark, tiny_dir
    ).root.startswith(checkpoint_dir)


def test_campaign_list_is_written_as_csv(spark, odd_dir, out_dir):
    customers = collect_by_key(
        campaign.top_customers(spark, odd_dir, out_dir), "customer_id"
    )
    part_files = Path(out_dir).glob("top_customers/*/*.csv")
    written_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text("utf-8").splitlines())
    ]
    assert {int(row["customer_id"]): row["gender"] for row in written_rows} == {
        customer_id: row["gender"] or "" for customer_id, row in customers.items()
    }


def test_capture_batches_is_idempotent(spark, odd_dir, out_dir):
    record_count, _ = (
        capturing.capture_batches(spark, odd_dir, out_dir).count() for _ in range(2)
    )
    workspace = Workspace(spark, odd_dir, out_dir)
    assert workspace.traffic().count() == record_count + len(
        read_rows(odd_dir, "captures")
    )
    assert collect_rows(workspace.snapshot("capture_totals").read()) == [
        {"added": 0, "total": record_count}
    ]
    assert (
        workspace.snapshot("refused_uploads/batches")
        .read()
        .filter("body = '[]'")
        .count()
        == 1
    )


def test_rejected_uploads_and_empty_samples_do_not_overwrite_reference(
    spark, small_dir, empty_dir, out_dir
):
    current = (
        capturing.replace_reference(spark, small_dir, out_dir)
        .filter("status = 'current'")
        .first()
    )
    capturing.replace_reference(spark, empty_dir, out_dir)
    capturing.sample_reference(spark, empty_dir, out_dir)
    metadata = capturing.reference_info(spark, empty_dir, out_dir).first()
    assert (metadata.loaded, metadata.samples, metadata.features) == (
        True,
        current.samples,
        current.features,
    )
    assert Workspace(spark, empty_dir, out_dir).reference().count() == current.samples


def test_expire_metric_samples_is_idempotent(spark, odd_dir, empty_dir, out_dir):
    first_run, second_run = (
        collect_rows(dashboards.expire_metric_samples(spark, data_dir, out_dir))
        for data_dir in (odd_dir, empty_dir)
    )
    assert any(row["expired"] for row in first_run)
    assert_same_rows(
        second_run, [row | {"expired": 0} for row in first_run if row["kept"]]
    )
    assert_same_rows(
        dashboards.expire_metric_samples(spark, odd_dir, out_dir), first_run
    )


@pytest.mark.parametrize(
    ("job", "table", "change"),
    [
        (scoring.batch_score, "card_features", "* EXCEPT (age)"),
        (
            validation.validate_feature_table,
            "card_features",
            "* EXCEPT (age), string(age) AS age",
        ),
        (validation.validate_feature_table, "card_features", "*, age AS age_again"),
    ],
)
def test_schema_mismatch_raises_error(spark, odd_dir, tmp_path, job, table, change):
    data_dir = write_tables(
        tmp_path, model_registry=read_rows(odd_dir, "model_registry")
    )
    invalid_df = spark.sql(
        f"SELECT {change} FROM {{rows}}", rows=read_table(spark, odd_dir, table)
    )
    invalid_df.write.parquet(f"{data_dir}/{table}.parquet")
    with pytest.raises(SchemaError, match="age"):
        job(spark, data_dir)


def test_empty_feature_table_raises_error(spark, empty_dir):
    with pytest.raises(ValueError, match="empty"):
        validation.validate_feature_table(spark, empty_dir)
