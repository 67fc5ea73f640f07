"""The workspace directory where jobs store their outputs and shared state."""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorewatch.operators import captures
from scorewatch.operators.ordering import TOP_K_LIMIT, last_rows
from scorewatch.session import run_concurrently, get_shared_folder
from scorewatch.sources.retention import RetainedSamples
from scorewatch.sources.storage import AppendTable, SnapshotTable
from scorewatch.sources.tables import (
    TABLES,
    has_table,
    get_latest_export,
    read_split,
    read_table,
    table_schema,
)

log = logging.getLogger(__name__)

DEFAULT_FEATURE_TABLE = "card_features"


class Workspace:
    """Named tables under one output directory, overlaid on the source tables in a data directory.

    The registry, run log, customers, scraped samples and captured traffic combine the rows written to the workspace
    with any source rows whose keys are not yet present. Jobs that share an ``out_dir`` therefore build on each
    other's output and still see new source data. Without an ``out_dir``, a job gets its own new directory under the
    session's shared directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = (
            out_dir or f"{get_shared_folder(spark)}/workspace-{uuid.uuid4().hex}"
        ).rstrip("/")
        self.outlives_job = out_dir is not None
        log.info("workspace: %s", self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def snapshot(self, name: str, file_format: str = "parquet") -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), file_format)

    def journal(self, name: str, file_format: str = "parquet") -> AppendTable:
        return AppendTable(self.spark, self.path(name), file_format)

    def publish(
        self, folder: str, version: int | None = None, **tables: Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Build and write independent snapshot tables under ``folder`` concurrently, and return the stored results."""

        def write(name: str) -> DataFrame:
            return self.snapshot(f"{folder}/{name}").write(tables[name](), version)

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *(partial(write, name) for name in tables)
                ),
                strict=True,
            )
        )

    def delivered(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def has_delivered(self, name: str) -> bool:
        return has_table(self.spark, self.data_dir, name)

    def _overlaid(
        self, name: str, snapshot: SnapshotTable, join_keys: Sequence[str]
    ) -> DataFrame:
        if not snapshot.exists():
            return self.delivered(name)
        stored = snapshot.read(table_schema(name))
        if not self.has_delivered(name):
            return stored
        return stored.unionByName(
            self.delivered(name)
            .select(*TABLES[name])
            .join(stored, list(join_keys), "left_anti")
        )

    def registry(self) -> DataFrame:
        return self._overlaid(
            "model_registry",
            self.snapshot("model_registry"),
            ["model_name", "version_no"],
        )

    def run_log(self) -> DataFrame:
        return self._overlaid(
            "run_log", self.snapshot("run_log"), ["run_id", "entry_id"]
        )

    def customers(self) -> DataFrame:
        """Return each customer's raw record from the latest merged extract, falling back to the source table."""
        return self._overlaid(
            "card_customers", self.snapshot("extract/updates"), ["customer_id"]
        )

    def metric_samples(self) -> DataFrame:
        """Return the retained samples plus source samples within the retention period. May contain duplicates."""
        retained = RetainedSamples(self.spark, self.path("metric_samples"))
        if retained.cut_off is None:
            return self.delivered("metric_samples")
        if not self.has_delivered("metric_samples"):
            return retained.read()
        source_df = self.delivered("metric_samples").select(*TABLES["metric_samples"])
        return retained.read().union(
            source_df.filter(f"scraped_at >= timestamp_micros({retained.cut_off}L)")
        )

    def features(self, table: str = DEFAULT_FEATURE_TABLE) -> DataFrame:
        """Read a feature table with splits: the source ``card_features``, the workspace's ``engineered_features``,
        or the latest export in ``feature_exports``.
        """
        if table == "engineered_features":
            return self.snapshot(table).read()
        if table == "feature_exports":
            return get_latest_export(self.delivered(table))
        if table == DEFAULT_FEATURE_TABLE:
            return self.delivered(table)
        raise ValueError(f"{table} is no feature table")

    def reference_version(self) -> int | None:
        """Return the version of the stored drift reference, or None if there is none."""
        return self.snapshot("reference/metadata", "json").version()

    def reference(self) -> DataFrame:
        """Return the drift reference for live traffic: the stored snapshot, falling back to the validation split."""
        version = self.reference_version()
        if version is None:
            return read_split(self.spark, self.data_dir, "valid")
        return self.snapshot("reference/records").read(version=version)

    def traffic(self, window: int | None = None) -> DataFrame:
        """Return the captured predictions: the production table plus source captures not yet ingested into it.

        If ``window`` is set, return only that many of the latest rows. Any subset of either table gives a lower
        bound on their timestamps, so older rows are filtered out at the scan and never reach the join.
        """
        production = self.journal("production")
        if not production.exists():
            return captures.latest_captures(self.delivered("captures"), window)
        use_top_k = bool(window) and window <= TOP_K_LIMIT
        start = (
            captures.first_window_start(
                production.tails(captures.PRODUCTION_SCHEMA), window
            )
            if use_top_k
            else None
        )
        stored = captures.filter_since(
            production.read(captures.PRODUCTION_SCHEMA), start
        )
        if not self.has_delivered("captures"):
            return captures.latest_captures(stored, window)

        source_df = captures.filter_since(self.delivered("captures"), start)
        if use_top_k:
            start = captures.window_start(
                captures.arrivals_per_minute(source_df), window
            )
            stored = captures.filter_since(stored, start)
            source_df = captures.filter_since(source_df, start)
        pending = source_df.join(
            stored.filter(stored.source == captures.SINGLE), "capture_id", "left_anti"
        )
        combined = stored.union(captures.production_records(pending, captures.SINGLE))
        return (
            combined
            if window is None
            else last_rows(combined, captures.arrival_order(combined), window)
        )

    def keyed_traffic(self) -> DataFrame:
        """Return the traffic with ``features`` as a map. Source captures retain all keys, including unknown ones."""
        stored = captures.to_feature_map_schema(
            self.journal("production").read(captures.PRODUCTION_SCHEMA)
        )
        if not self.has_delivered("captures"):
            return stored
        source_df = captures.to_feature_map_schema(
            self.delivered("captures"), captures.SINGLE
        )
        return source_df.unionByName(
            stored.join(source_df, ["source", "capture_id"], "left_anti")
        )
