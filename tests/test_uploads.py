"""Tests that malformed JSON uploads are rejected and well-formed ones are ingested without data loss.

The request bodies are synthetic, and some are deliberately corrupted.
"""

import json

import pytest
from pyspark.sql import functions as F

from scorewatch.operators import shared_columns
from scorewatch.plans import capturing, monitoring
from scorewatch.session import setting
from scorewatch.sources import uploads
from scorewatch.sources.tables import read_table
from scorewatch.sources.workspace import Workspace
from tests.odd_tables import timestamp_at
from tests.support import collect_by_key, write_tables


def make_upload_rows(*requests: tuple[str, str | dict]) -> list[dict]:
    serialized_requests = [
        (endpoint, body if isinstance(body, str) else json.dumps(body))
        for endpoint, body in requests
    ]
    return [
        {
            "upload_id": i,
            "received_at": timestamp_at(i + 0.000001),
            "endpoint": endpoint,
            "body": body,
        }
        for i, (endpoint, body) in enumerate(serialized_requests)
    ]


def test_replace_reference_requires_single_well_formed_json_object(
    spark, tmp_path, out_dir
):
    records = [{"age": 30, "income": 5.5, "é": {"nested": [1]}}, {"note": None}, {}]
    malformed_bodies = [
        '{"data":[{"age":2}]},"description":"x"',
        '{"data":[{"age":NaN}]}',
        '{"data":[{}],}',
        '{"data":[{}]}]',
    ]
    requests = [
        ("/reference", body)
        for body in (
            {"data": records, "feature_names": ["z", "age"]},
            *malformed_bodies,
            "[" * 200_000,
        )
    ]
    data_dir = write_tables(
        tmp_path / "data", monitor_uploads=make_upload_rows(*requests)
    )

    statuses = collect_by_key(
        capturing.replace_reference(spark, data_dir, out_dir), "upload_id"
    )
    assert [statuses[i]["status"] for i in range(6)] == ["current"] + ["invalid"] * 5
    assert collect_by_key(capturing.reference_info(spark, data_dir, out_dir), "loaded")[
        True
    ] == {
        "loaded": True,
        "upload_id": 0,
        "uploaded_at": timestamp_at(0.000001),
        "samples": 3,
        "column_names": ["age", "income", "note", "é"],
        "description": None,
        "features": ["z", "age"],
    }
    workspace = Workspace(spark, data_dir, out_dir)
    assert [
        json.loads(row.record)
        for row in workspace.reference().orderBy("record_no").collect()
    ] == records
    rejected = collect_by_key(
        workspace.snapshot("refused_uploads/references").read(), "upload_id"
    )
    assert [rejected[i]["refusal"] for i in range(1, 6)] == ["malformed"] * 4 + [
        "nested_too_deeply"
    ]


def test_large_upload_is_accepted_and_split_across_partitions(spark, tmp_path):
    oversized_record = (
        '{"age": -1, "photo": "%s", "%s": %s, "timestamp": "\\ud800"}'
        % ("x" * 21_000_000, "k" * 60_000, "9" * 5000)
    )
    body = '{"data": [%s, %s]}' % (
        oversized_record,
        ", ".join(f'{{"age": {age}}}' for age in range(999)),
    )
    data_dir = write_tables(
        tmp_path, monitor_uploads=make_upload_rows(("/capture/batch", body))
    )
    captured = collect_by_key(capturing.capture_batches(spark, data_dir), "record_no")
    assert [captured[record_no]["age"] for record_no in range(1, 1001)] == list(
        range(-1, 999)
    )

    with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"):
        _, records_df = uploads.parse_uploads(
            read_table(spark, data_dir, "monitor_uploads"), uploads.BATCH_ENDPOINT
        )
        assert (
            len(
                set(
                    uploads.parse_typed_records(records_df)
                    .select(F.spark_partition_id())
                    .collect()
                )
            )
            > 1
        )


@pytest.fixture
def free_form_dir(spark, tmp_path):
    def make_reference_record(i: int) -> dict:
        return {
            "it's": i,
            "flag": i % 2,
            "city": i or "Hue",
            "unsent": 1,
            "quoted": i,
            "empty": None,
            "timestamp": 5,
        }

    def make_current_record(i: int) -> dict:
        return {"it's": i + 1000, "flag": i % 2, "city": 1, "empty": 1}

    single_captures = [
        {
            "capture_id": i,
            "received_at": timestamp_at(-i),
            "features": list(make_current_record(i).items()),
        }
        for i in range(60)
    ]
    batch = {"data": [make_current_record(i) | {"quoted": str(i)} for i in range(60)]}
    upload_rows = make_upload_rows(
        ("/reference", {"data": [make_reference_record(i) for i in range(50)]}),
        ("/capture/batch", batch),
    )
    return write_tables(
        tmp_path / "data", captures=single_captures, monitor_uploads=upload_rows
    )


def test_drift_is_computed_on_shared_numeric_columns(
    monkeypatch, spark, free_form_dir, out_dir
):
    monkeypatch.setattr(shared_columns, "COLUMNS_AT_ONCE", 2)
    capturing.capture_batches(spark, free_form_dir, out_dir)
    drift_by_column = collect_by_key(
        monitoring.drift_on_shared_columns(spark, free_form_dir, out_dir), "column_name"
    )
    assert {
        name: tuple(row.values())[1:-1] for name, row in drift_by_column.items()
    } == {
        "it's": ("compared", 50, 120, "ks", pytest.approx(0, abs=1e-12), True),
        "flag": ("compared", 50, 120, "proportion_z", pytest.approx(1), False),
        "quoted": ("compared", 50, 0, None, None, None),
        "city": ("not_numeric", *[None] * 5),
        "empty": ("not_numeric", *[None] * 5),
        "unsent": ("not_shared", *[None] * 5),
        "timestamp": ("excluded", *[None] * 5),
    }
    assert {row["drift_score"] for row in drift_by_column.values()} == {0.5}
    workspace = Workspace(spark, free_form_dir, out_dir)
    assert workspace.journal("reports", "json").read().first().drifted_features == [
        "it's"
    ]
    gauges = collect_by_key(
        workspace.snapshot("gauges").read(), "metric", "feature_name"
    )
    assert gauges["monitor_feature_drift", "it's"]["gauge_value"] == 1


def test_shared_column_analysis_records_skip_reason(
    spark, free_form_dir, empty_dir, tmp_path, out_dir
):
    upload_rows = make_upload_rows(
        ("/reference", {"data": [{"unsent": 1}]}),
        ("/capture/batch", {"data": [{}] * 100}),
    )
    unshared_dir = write_tables(
        tmp_path / "unshared", captures=[], monitor_uploads=upload_rows
    )
    cases = [(empty_dir, None), (free_form_dir, 99), (unshared_dir, None)]
    results = [
        monitoring.drift_on_shared_columns(
            spark, data_dir, out_dir, window=size
        ).collect()
        for data_dir, size in cases
    ]
    assert results == [[], [], [("unsent", "not_shared", *[None] * 6)]]
    analyses = (
        Workspace(spark, empty_dir, out_dir)
        .journal("analyses")
        .read()
        .orderBy("created_at")
        .collect()
    )
    assert [row.status for row in analyses] == [
        "no_reference",
        "too_few_samples",
        "no_shared_columns",
    ]
