"""DataFrame helpers for the corpus operators: checkpointing, document keys and let-bindings."""

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.session import SHUFFLE_CLEANUP_SETTING, setting, get_shared_folder

# Paths written by ``checkpoint_to_parquet`` during the innermost ``checkpoint_and_clean_up`` call.
_INTERMEDIATE_PATHS: ContextVar[list[str]] = ContextVar("steps")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, directory: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared folder as Parquet and read it back.

    The checkpoint survives executor loss, so upstream shuffle files are released immediately. The checkpoint
    itself is deleted on application exit at the latest.
    """
    spark = df.sparkSession
    checkpoint_dir = new_scratch_path(spark, "step")
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        # Most values are ids and hashes, for which dictionary encoding only adds overhead.
        df.write.option("parquet.enable.dictionary", "false").parquet(checkpoint_dir)
    fs, path = _resolve_hadoop_path(spark, checkpoint_dir)
    fs.deleteOnExit(path)
    _INTERMEDIATE_PATHS.get([]).append(checkpoint_dir)
    return spark.read.schema(df.schema).parquet(checkpoint_dir)


def checkpoint_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``build``, then delete the intermediate checkpoints it created."""
    intermediate_dirs: list[str] = []
    token = _INTERMEDIATE_PATHS.set(intermediate_dirs)
    try:
        df = build()
    finally:
        _INTERMEDIATE_PATHS.reset(token)
    result_df = checkpoint_to_parquet(df)
    for checkpoint_dir in intermediate_dirs:
        fs, path = _resolve_hadoop_path(df.sparkSession, checkpoint_dir)
        fs.delete(path, True)
    return result_df


def checkpoint_with_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``id`` column and checkpoint ``df``, so the ids stay stable across task retries."""
    return checkpoint_to_parquet(df.withColumn("id", F.monotonically_increasing_id()))


def document_key() -> Column:
    """Build the ``doc`` key that identifies and orders documents. As a struct, it joins even if ``doc_id`` is null."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("doc")


def wrap_rows(docs: DataFrame, *result_cols: str) -> DataFrame:
    """Select the ``doc`` key and a ``row`` struct of the input columns, excluding any that ``result_cols`` replace."""
    return docs.drop(*result_cols).select(document_key(), F.struct("*").alias("row"))


def unwrap_rows(df: DataFrame, text: Column, *result_cols: Column | str) -> DataFrame:
    """Restore the input columns, replacing the original text with ``text`` and appending ``result_cols``."""
    nested_df = df.select(
        F.col("row").withField("text", text).alias("row"),
        F.struct(*result_cols).alias("results"),
    )
    return nested_df.select("row.*", "results.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def task_count(spark: SparkSession, total_size: int | None, size_per_task: int) -> int:
    """Return the task count needed for about ``size_per_task`` each, but at least ``spark.sql.shuffle.partitions``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-(total_size or 0) // size_per_task),
    )
