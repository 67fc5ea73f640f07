"""Tests that streaming output is independent of micro-batch boundaries, restarts and replays."""

import random
import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from scorewatch.streaming import capture
from tests.support import collect_by_key, read_captured_rows


class FileStreamSource:
    """A data directory that receives one table as three shuffled files to simulate late and duplicate rows."""

    def __init__(self, source_dir: str, data_dir: Path, table: str):
        self.data_dir = str(data_dir)
        self.files = data_dir / f"{table}.parquet"
        self.files.mkdir(parents=True)
        for source_path in Path(source_dir).iterdir():
            if source_path.name != self.files.name:
                (data_dir / source_path.name).symlink_to(source_path)
        self.rows = pq.read_table(f"{source_dir}/{table}.parquet")
        self.order = random.Random(2).sample(range(len(self.rows)), len(self.rows))

    def deliver(self, *part_numbers: int) -> None:
        for part_no in part_numbers:
            pq.write_table(
                self.rows.take(self.order[part_no::3]),
                self.files / f"{part_no}.parquet",
            )


def test_buffer_evicts_by_arrival_time_not_processing_order(spark, odd_dir, tmp_path):
    source = FileStreamSource(odd_dir, tmp_path / "data", "captures")
    source.deliver(0, 1, 2)
    retained = collect_by_key(
        capture.stream_retention(spark, source.data_dir, size=70, files_per_batch=1),
        "recency",
    )
    latest_ids = [row["capture_id"] for row in reversed(read_captured_rows(odd_dir))][
        :70
    ]
    assert [
        retained[recency]["capture_id"] for recency in sorted(retained)
    ] == latest_ids


def rows_scanned(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def collect_actions(cycles_df) -> list[tuple]:
    return [
        (row.served_version, row.action)
        for row in cycles_df.orderBy("batch_id", "cycle_start").collect()
    ]


def raise_injected_failure(*args):
    raise RuntimeError("made to fail")
