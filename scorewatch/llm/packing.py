"""Pack tokenised documents into training sequences.

Only the histogram of piece lengths is collected to the driver. The resulting plan maps the n-th piece of each
length to a sequence. Spark ranks the pieces within each length and joins them to the plan.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.llm.arrays import text_udf
from scorewatch.llm.frames import checkpoint_with_ids
from scorewatch.llm.pack_plans import Plan, plan_packing
from scorewatch.llm.tokens import shared_encoder
from scorewatch.operators.lookups import join_lookup
from scorewatch.session import create_local_df

_PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"


def split_into_pieces(
    docs: DataFrame,
    capacity: int,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Only the first piece may be shorter. Each has ``doc_id``, ``piece`` (zero-based), ``start``, ``length``,
    ``ids_crc32`` and, if ``with_ids`` is set, ``ids`` (little-endian unsigned 32-bit integers). Null or empty text
    yields only ``end_id``. Duplicate rows produce duplicate pieces.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def split_token_ids(ids: np.ndarray) -> Iterator[tuple]:
        for piece_idx, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            packed = ids[start:end].astype("<u4").tobytes()
            yield piece_idx, start, end - start, zlib.crc32(packed), (
                packed if with_ids else None
            )

    def tokenise_texts(texts: list[str | None]) -> list[list[tuple]]:
        encode = get_encoder()
        eos = np.array([end_id], np.uint32)
        return [
            list(split_token_ids(np.concatenate([encode(text), eos]) if text else eos))
            for text in texts
        ]

    pieces_col = text_udf(
        tokenise_texts, f"array<struct<{_PIECE_SCHEMA}, ids binary>>", 1 << 20
    )("text").alias("pieces")
    pieces = docs.select("doc_id", pieces_col).select("doc_id", F.inline("pieces"))
    return pieces if with_ids else pieces.drop("ids")


def _slots(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, pieces per sequence, and first sequence and offset for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_by_length(pieces: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` within each piece length.

    Same-length pieces written by one task already have consecutive ids, so even the most frequent length needs no
    global sort.
    """
    task_stats = pieces.groupBy("length", "task").agg(
        F.min("id").alias("first_id"), F.count("*").alias("count")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    rank_offsets = task_stats.select(
        "length", "task", (preceding_count - F.col("first_id")).alias("shift")
    )
    return join_lookup(pieces, rank_offsets, ["length", "task"]).withColumn(
        "rank", F.col("id") + F.col("shift")
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``. Lengths must be from 1 to ``capacity``."""
    wrapped = pieces.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("row")
    )
    checkpointed = checkpoint_with_ids(
        wrapped.sortWithinPartitions("length").withColumn(
            "task", F.spark_partition_id()
        )
    )
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in checkpointed.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    # The plan is safe to broadcast: it has a few patterns per length, regardless of the number of pieces.
    schema = "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"
    slots = F.broadcast(
        create_local_df(pieces.sparkSession, _slots(plan_packing(histogram)), schema)
    )
    assigned = (
        _rank_by_length(checkpointed)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def pack(
    docs: DataFrame, *, capacity: int = 1024, end_id: int = 2, **options
) -> DataFrame:
    """Split ``docs`` into pieces and pack them into as few ``capacity``-token sequences as the planner can find.

    See ``split_into_pieces`` for ``options``, output columns and edge cases, and ``place_pieces`` for the two
    additional columns.
    """
    return place_pieces(
        split_into_pieces(docs, capacity, end_id=end_id, **options), capacity
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate token ids per sequence, returning ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
