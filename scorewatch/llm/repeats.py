"""Find duplicates in a large collection of mostly unique hash keys.

Shuffling one row per key would spend most of the time on unique keys. Instead, each task packs its keys into one
binary value per target partition, and only duplicate keys are expanded into rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.arrays import mix64, concat_ranges, find_runs, rebatch_by_group
from scorewatch.llm.frames import task_count

KEYS_PER_TASK = 2_000_000
_PACKED_BYTES = 4 << 20
_HASH_FILTER_SIZE = 1 << 20


def _unpack_int64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def _find_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate keys, grouped by key, and each duplicate key's occurrence count.

    ``sort`` is much faster than ``argsort``, so keys are first filtered by the low bits of the duplicate values.
    """
    sorted_keys = np.sort(keys)
    hash_filter = np.zeros(_HASH_FILTER_SIZE, bool)
    hash_filter[
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] & _HASH_FILTER_SIZE - 1
    ] = True
    indices = np.flatnonzero(hash_filter[keys & _HASH_FILTER_SIZE - 1])
    indices = indices[keys[indices].argsort(kind="stable")]
    _, counts = find_runs(keys[indices])
    return indices[(counts > 1).repeat(counts)], counts[counts > 1]


def _assign_partitions(
    keys: np.ndarray, ids: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign each occurrence to a partition, salting hot keys to avoid skew.

    A key's occurrences in the batch are paired, and any leftover joins the last pair. The first pair is unsalted,
    so it is co-located with occurrences from other batches. Every other pair is detectable as a duplicate on its
    own, so it can go to any partition.
    """
    indices, counts = _find_duplicates(keys)
    pair_rank = (
        np.minimum(
            concat_ranges(np.zeros_like(counts), counts), (counts - 2).repeat(counts)
        )
        & ~1
    )
    pair_starts = indices[(counts.cumsum() - counts).repeat(counts) + pair_rank]
    salted = keys.copy()
    salted[indices] += np.where(
        pair_rank > 0, mix64(ids[pair_starts]).view(np.int64) + pair_rank, 0
    )
    return (mix64(salted) % np.uint64(n_partitions)).astype(
        np.min_scalar_type(n_partitions)
    )


def _pack(batch: pa.RecordBatch, n_partitions: int) -> pa.RecordBatch:
    counts = pc.binary_length(batch["keys"]).to_numpy().astype(np.int64) // 8
    ids = batch["id"].to_numpy().repeat(counts)
    keys = _unpack_int64(batch["keys"])
    tags = (
        _unpack_int64(batch["tags"])
        if "tags" in batch.schema.names
        else concat_ranges(np.zeros_like(counts), counts)
    )
    tags, partition_ids = tags.astype(
        np.min_scalar_type(tags.max(initial=0))
    ), _assign_partitions(keys, ids, n_partitions)
    order = partition_ids.argsort(kind="stable")
    starts, _ = find_runs(partition_ids[order])
    packed = {
        name: pa.array(
            [chunk.tobytes() for chunk in np.split(values[order], starts)[1:]],
            pa.binary(),
        )
        for name, values in {"id": ids, "key": keys, "tag": tags}.items()
    }
    return pa.record_batch(
        {"part": partition_ids[order[starts]].astype(np.int32), **packed}
    )


def _keep_repeated(packed: pa.Table) -> pa.Table:
    keys = _unpack_int64(packed["key"])
    key_bytes = pc.binary_length(packed["key"]).to_pylist()
    # Each task packed its tags in the smallest dtype that fits, so infer the width per chunk.
    chunks = zip(packed["tag"].to_pylist(), key_bytes, strict=True)
    tags = np.concatenate(
        [np.frombuffer(chunk, f"u{8 * len(chunk) // size}") for chunk, size in chunks]
    )
    indices, _ = _find_duplicates(keys)
    return pa.table(
        {
            "id": _unpack_int64(packed["id"])[indices],
            "key": keys[indices],
            "tag": tags[indices].astype(np.int64),
        }
    )


def repeated_keys(df: DataFrame) -> DataFrame:
    """Return (id, key, tag) for every occurrence of a key that occurs more than once.

    ``df`` has the columns ``id`` and ``keys`` (64-bit integers packed into a binary value). An optional ``tags``
    column, packed the same way, attaches a non-negative integer to each key; the default tag is the key's position.
    ``df`` must be materialised so that a retried task sends every key to the same partition.
    """
    total_bytes = df.agg(F.sum(F.length("keys"))).first()[0]
    n_partitions = task_count(df.sparkSession, total_bytes, 8 * KEYS_PER_TASK)

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack(batch, n_partitions)
            for batch in rebatch_by_group(batches, ["id"], "keys", _PACKED_BYTES)
        )

    packed = df.mapInArrow(pack_keys, "part int, id binary, key binary, tag binary")
    by_partition = packed.repartitionById(n_partitions, "part").groupBy("part")
    return by_partition.applyInArrow(_keep_repeated, "id long, key long, tag long")
