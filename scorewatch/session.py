"""Spark session setup, checkpointing and session-level utilities."""

import tempfile
import threading
import warnings
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CHECKPOINT_CLEANUP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    CHECKPOINT_CLEANUP_SETTING: "true",
}

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_LIMIT = 8000

_SETTING_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("scorewatch").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Set the codegen method size limit to the JVM's JIT limit, unless it is already configured.

    For stages that use all 33 features, whole-stage codegen by default emits a method too large to JIT-compile,
    so it runs interpreted. With this limit, Spark falls back to smaller methods. Narrow stages are not affected.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, JIT_METHOD_LIMIT)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and default workspaces, which all executors must be able to access.

    It is configured by ``spark.checkpoint.dir``. Only a local session may leave that unset, in which case
    a temporary directory is created.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="scorewatch-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def warn_if_checkpoint_cleanup_disabled(spark: SparkSession) -> None:
    """Warn if checkpoint cleanup is disabled; long-running jobs rely on it to remove per-batch checkpoints."""
    if (
        spark.sparkContext.getConf().get(CHECKPOINT_CLEANUP_SETTING, "false").lower()
        != "true"
    ):
        warnings.warn(
            f"{CHECKPOINT_CLEANUP_SETTING} is off, so every batch leaves checkpoints behind",
            stacklevel=2,
        )


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, so expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, holding a lock so threads cannot undo each other's changes."""
    with _SETTING_LOCK:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)
