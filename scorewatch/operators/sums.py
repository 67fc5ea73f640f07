"""Tree aggregation of fixed-size arrays, such as histograms, from per-task partial sums."""

import math
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewatch.session import SHUFFLE_CLEANUP_SETTING, setting

PARTIAL_SUM_SCHEMA = "key bigint, share bigint, numbers binary"
# Maximum number of partial sums merged per group at each level of the aggregation tree.
FAN_IN = 32

_HEADER_FORMAT = "<qq"
_INT8_OVERFLOW_SENTINEL = -128


def packed(numbers: np.ndarray) -> bytes:
    """Compress an array losslessly. Small integers are first encoded as int8, with other values appended as doubles."""
    numbers = numbers.ravel()
    with np.errstate(invalid="ignore"):
        int8_values = numbers.astype(np.int8)
    overflow_idx = np.flatnonzero(
        (int8_values != numbers) | (int8_values == _INT8_OVERFLOW_SENTINEL)
    )
    int8_values[overflow_idx] = _INT8_OVERFLOW_SENTINEL
    payload = int8_values.tobytes() + numbers[overflow_idx].astype(float).tobytes()
    return struct.pack(_HEADER_FORMAT, len(int8_values), len(payload)) + pa.compress(
        payload, "zstd", asbytes=True
    )


def unpacked(content: bytes) -> np.ndarray:
    """Decode the output of ``packed`` into a flat array of doubles."""
    count, payload_size = struct.unpack_from(_HEADER_FORMAT, content)
    payload = pa.decompress(
        content[struct.calcsize(_HEADER_FORMAT) :], payload_size, "zstd", asbytes=True
    )
    int8_values = np.frombuffer(payload, np.int8, count)
    numbers = int8_values.astype(float)
    numbers[np.flatnonzero(int8_values == _INT8_OVERFLOW_SENTINEL)] = np.frombuffer(
        payload, offset=count
    )
    return numbers


def part(key: int, shard_id: int, numbers: np.ndarray) -> pa.RecordBatch:
    """Build a record batch holding one shard's partial sum for ``key``."""
    return pa.record_batch(
        {"key": [key], "share": [shard_id], "numbers": [packed(numbers)]}
    )


def reduce_partial_sums(
    partial_sums: DataFrame,
    num_shards: int,
    finalize: Callable[[int, np.ndarray], np.ndarray],
    fan_in: int = FAN_IN,
) -> dict[int, bytes]:
    """Merge the partial sums by key and apply ``finalize(key, total)``. Only the packed results are collected."""
    spark = partial_sums.sparkSession

    def reduce_level(partial_sums: DataFrame, num_groups: int) -> DataFrame:
        def sum_group(group_key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            key, shard_id = (scalar.as_py() for scalar in group_key)
            total = sum(unpacked(numbers.as_py()) for numbers in group["numbers"])
            return pa.table(
                part(key, shard_id, finalize(key, total) if num_groups == 1 else total)
            )

        sharded = partial_sums.selectExpr(
            "key", f"share % {num_groups} AS share", "numbers"
        )
        # Repartition explicitly: packed partial sums are so small that Spark would coalesce them into one task.
        sharded = sharded.repartition(
            spark.sparkContext.defaultParallelism, "key", "share"
        )
        return sharded.groupBy("key", "share").applyInArrow(
            sum_group, PARTIAL_SUM_SCHEMA
        )

    # A plan built with this setting cleans up its shuffle files after it runs, so they do not accumulate across calls.
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        while (num_shards := math.ceil(num_shards / fan_in)) > 1:
            partial_sums = reduce_level(partial_sums, num_shards)
        totals = reduce_level(partial_sums, 1)
    return {row["key"]: row["numbers"] for row in totals.toArrow().to_pylist()}
