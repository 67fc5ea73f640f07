"""Shard a corpus using a two-pass external shuffle.

A seeded hash distributes rows across buckets that fit in memory, and each bucket is shuffled with Fisher-Yates. The
concatenated buckets form a uniform permutation of the corpus, which is split into shards with equal row counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewatch.llm.frames import checkpoint_with_ids, task_count, wrap_rows

BUCKETS_PER_SHARD = 16
# Estimated memory overhead per row, excluding its text.
ROW_BYTES = 128
# The bucket offsets, eight bytes each, are the only table that is collected and broadcast.
MAX_BUCKETS = 1 << 23


def _with_shuffle_keys(
    rows: DataFrame, seed: int, skew_threshold_bytes: int
) -> tuple[DataFrame, int]:
    """Return each ``row`` with its random shuffle key, ``draw``, and the estimated total size in bytes.

    Duplicate rows share a shuffle key. If they are large enough to skew a bucket, they are salted with unique ids.
    """
    row_size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long") + ROW_BYTES
    doc_sizes = rows.groupBy("doc").agg(
        F.sum(row_size).alias("bytes"), F.count("*").alias("copies")
    )
    is_skewed = (F.col("copies") > 1) & (F.col("bytes") > skew_threshold_bytes)
    total_bytes, has_skew = doc_sizes.agg(F.sum("bytes"), F.bool_or(is_skewed)).first()
    if has_skew:
        skewed_keys = doc_sizes.filter(is_skewed).select("doc")
        salted = checkpoint_with_ids(rows.join(skewed_keys, "doc", "left_semi"))
        rows = rows.join(skewed_keys, "doc", "left_anti").unionByName(
            salted, allowMissingColumns=True
        )
    shuffle_key = F.xxhash64(F.lit(seed).cast("long"), *rows.drop("row").columns)
    return rows.select("row", shuffle_key.alias("draw")), total_bytes or 0


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, *, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign every row a ``shard`` below ``n_shards`` and a consecutive, zero-based ``slot`` within that shard.

    Shard row counts differ by at most one. The order depends on the seed and the documents, not on their
    partitioning. Null or empty text, null ids and duplicate rows are assigned like any other row. The relative
    order of rows with the same id and text is unspecified.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    spark = docs.sparkSession
    rows, total_bytes = _with_shuffle_keys(
        wrap_rows(docs, "shard", "slot"), seed, bucket_bytes // 8
    )
    n_buckets = max(n_shards * BUCKETS_PER_SHARD, -(-total_bytes // bucket_bytes))
    if n_buckets > MAX_BUCKETS:
        raise ValueError(
            f"{total_bytes} bytes need {n_buckets} buckets, more than {MAX_BUCKETS}: raise bucket_bytes"
        )
    bucketed = rows.withColumn("bucket", F.pmod("draw", F.lit(n_buckets)).cast("int"))

    counts_table = bucketed.groupBy("bucket").count().toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[counts_table["bucket"].to_numpy()] = counts_table["count"].to_numpy()
    bucket_starts = spark.sparkContext.broadcast(counts.cumsum() - counts)
    shard_starts = -(-np.arange(n_shards) * counts.sum() // n_shards)

    def shuffle_bucket(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        # Input order is non-deterministic, so sort by shuffle key before applying NumPy's Fisher-Yates shuffle.
        order = table["draw"].to_numpy().argsort()
        np.random.default_rng([seed % 2**64, bucket]).shuffle(order)
        positions = bucket_starts.value[bucket] + np.arange(len(order))
        shard = (shard_starts.searchsorted(positions, "right") - 1).astype(np.int32)
        return pa.table(
            {
                "row": table["row"].take(order),
                "shard": shard,
                "slot": positions - shard_starts[shard],
            }
        )

    schema = (
        StructType()
        .add("row", rows.schema["row"].dataType)
        .add("shard", "integer")
        .add("slot", "long")
    )
    grouped = bucketed.repartitionById(
        task_count(spark, total_bytes, bucket_bytes), "bucket"
    ).groupBy("bucket")
    return grouped.applyInArrow(shuffle_bucket, schema).select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, path: str, n_shards: int, **options) -> DataFrame:
    """Shuffle ``docs``, write Parquet partitioned by ``shard`` to the new directory ``path``, and read it back."""
    sharded = shuffle_into_shards(docs, n_shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
