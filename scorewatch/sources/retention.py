"""Storage for scraped metric samples within the retention period, partitioned by UTC date."""

from pyspark.sql import DataFrame, SparkSession

from scorewatch.functions.columns import aliased_columns
from scorewatch.functions.times import DAY_SECONDS, MICROS_PER_SECOND, utc_day
from scorewatch.operators.timeseries import SERIES_KEYS
from scorewatch.session import materialize, create_local_df
from scorewatch.sources.storage import SnapshotTable
from scorewatch.sources.tables import TABLES, table_schema

_SAMPLE_KEYS = [*SERIES_KEYS, "scraped_at"]
_MANIFEST_SCHEMA = "sample_date date, folder string, cut_off bigint"


class RetainedSamples:
    """Sample store. Each update writes changed partitions, then the manifest of active partitions for readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._changes = SnapshotTable(spark, f"{path}/changes")
        self._days = SnapshotTable(spark, f"{path}/days")
        manifest = (
            self._days.read(_MANIFEST_SCHEMA).collect() if self._days.exists() else []
        )
        self._folders = {entry.sample_date: entry.folder for entry in manifest}
        self.cut_off: int | None = manifest[0].cut_off if manifest else None

    def read(self) -> DataFrame:
        schema = table_schema("metric_samples")
        paths = [f"{self._changes.path}/{folder}" for folder in self._folders.values()]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def update(self, incoming_samples: DataFrame, retention_days: int) -> DataFrame:
        """Merge in samples, keep the last ``retention_days``, and count the distinct samples kept and expired."""
        stored_samples = self.read().selectExpr("*", "true AS stored")
        samples = stored_samples.union(
            incoming_samples.selectExpr(*TABLES["metric_samples"], "false AS stored")
        )
        samples = samples.select(
            "*", *aliased_columns(sample_date=utc_day("scraped_at"))
        )
        latest_micros = samples.selectExpr(
            "coalesce(unix_micros(max(scraped_at)), 0)"
        ).first()[0]
        cut_off = latest_micros - retention_days * DAY_SECONDS * MICROS_PER_SECOND
        is_retained = f"(scraped_at >= timestamp_micros({cut_off}L))"

        distinct_samples = samples.groupBy("sample_date", *_SAMPLE_KEYS).agg(
            *aliased_columns(stored="bool_or(stored)")
        )
        report_aggs = aliased_columns(
            kept=f"count_if({is_retained})",
            expired=f"count_if(NOT {is_retained})",
            changed=f"any({is_retained} != stored)",
        )
        report = materialize(
            distinct_samples.groupBy("sample_date", "metric").agg(*report_aggs)
        )
        retained_days = (
            report.groupBy("sample_date")
            .agg(*aliased_columns(changed="any(changed)", kept="sum(kept)"))
            .filter("kept > 0")
        )
        is_changed_by_day = dict(retained_days.drop("kept").collect())

        if changed_days := [day for day in is_changed_by_day if is_changed_by_day[day]]:
            samples_to_write = (
                samples.filter(is_retained)
                .filter(samples.sample_date.isin(changed_days))
                .dropDuplicates(_SAMPLE_KEYS)
            )
            self._changes.write(samples_to_write, partition_by=["sample_date"])
            commit_dir = max(self._changes.commits().values()).rpartition("/")[2]
            self._folders |= {
                day: f"{commit_dir}/sample_date={day}" for day in changed_days
            }
        self._folders, self.cut_off = {
            day: self._folders[day] for day in is_changed_by_day
        }, cut_off
        self._days.write(
            create_local_df(
                self.spark,
                [(*entry, cut_off) for entry in self._folders.items()],
                _MANIFEST_SCHEMA,
            )
        )
        return report.drop("changed")
