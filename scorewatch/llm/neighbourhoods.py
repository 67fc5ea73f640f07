"""Verify LSH candidates without shuffling candidate pairs.

A bucket's *leader* is its smallest id, and all buckets with the same leader form a *neighbourhood*. A text is
shuffled once per neighbourhood it belongs to, rather than once per bucket or pair. Large neighbourhoods are split
into *blocks* of bounded size. The unit of work is a *tile*, which compares one block with itself or with one other
block. Pairs are materialised only within a tile, which outputs one row per text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.arrays import (
    SLICE_BYTES,
    concat_ranges,
    find_runs,
    rebatch_by_group,
)
from scorewatch.llm.components import connected_components, union_find
from scorewatch.llm.frames import checkpoint_to_parquet
from scorewatch.llm.minhash import MinHash, Shingles, normalise_text
from scorewatch.llm.repeats import repeated_keys

BLOCK_TEXTS = 256
BLOCK_BYTES = 1 << 19
_PAIRS_PER_BATCH = 1 << 14
_TILE_KEYS = ["leader", "left_block", "right_block"]
_LEFT, _BOTH, _RIGHT = range(3)

# Returns a boolean mask of the pairs (left[i], right[i]) of shingled texts that match.
Verifier = Callable[[Shingles, np.ndarray, np.ndarray], np.ndarray]


def find_candidates(signatures: DataFrame, bands: int) -> DataFrame:
    """Return the texts in the checkpointed ``signatures`` (id, keys) that share an LSH bucket with another text.

    ``buckets`` identifies the text's bucket in each band by its leader, and ``leaders`` lists its neighbourhoods.
    """
    collisions = checkpoint_to_parquet(repeated_keys(signatures.select("id", "keys")))
    with_leaders = collisions.join(
        checkpoint_to_parquet(
            collisions.groupBy("key").agg(F.min("id").alias("leader"))
        ),
        "key",
    )
    band_leaders = (
        F.min(F.when(F.col("tag") == band, F.col("leader"))) for band in range(bands)
    )
    # Repartition first: a text has at most one row per band, which is far less to shuffle than its partial aggregates.
    by_text = with_leaders.select("id", "tag", "leader").repartition("id").groupBy("id")
    return by_text.agg(F.array(*band_leaders).alias("led_by")).select(
        "id",
        F.transform("led_by", lambda leader: F.coalesce(leader, "id")).alias("buckets"),
        F.array_distinct(F.array_compact("led_by")).alias("leaders"),
    )


def checkpoint_candidates(candidates: DataFrame) -> DataFrame:
    """Checkpoint candidates and their texts, deduplicated by id. Duplicates arise only from duplicate corpus rows."""
    checkpointed = checkpoint_to_parquet(candidates)
    has_duplicates = checkpointed.agg(F.count("id") > F.count_distinct("id")).first()[0]
    return (
        checkpoint_to_parquet(checkpointed.dropDuplicates(["id"]))
        if has_duplicates
        else checkpointed
    )


def _candidate_pairs(
    tiles: pa.RecordBatch, once: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Generate each tile's row pairs and return the (left, right) indices of those that share a bucket.

    With ``once``, a pair is emitted only in the neighbourhood of its first shared bucket.
    """
    tile_keys = [tiles[name].to_numpy() for name in _TILE_KEYS]
    side = tiles["side"].to_numpy()
    tile_end, side_end = (
        (starts + counts).repeat(counts)
        for starts, counts in (find_runs(*tile_keys), find_runs(*tile_keys, side))
    )
    right_starts = np.where(side == _BOTH, np.arange(len(side)) + 1, side_end)
    pair_counts = tile_end - right_starts
    left = np.arange(len(side)).repeat(pair_counts)
    right = concat_ranges(right_starts, pair_counts)

    buckets = tiles["buckets"].flatten().to_numpy().reshape(len(side), -1)
    is_candidate = np.empty(len(left), bool)
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        same_bucket = buckets[left[chunk]] == buckets[right[chunk]]
        is_candidate[chunk] = same_bucket.any(axis=1)
        if once:
            is_candidate[chunk] &= (
                buckets[left[chunk], same_bucket.argmax(axis=1)]
                == tile_keys[0][left[chunk]]
            )
    return left[is_candidate], right[is_candidate]


def _assign_to_tiles(
    members: DataFrame, side: int | Column, left_block: Column, right_block: Column
) -> DataFrame:
    tile_cols = {
        "left_block": left_block,
        "right_block": right_block,
        "side": F.lit(side),
    }
    return members.select(
        "leader",
        *(col.alias(name) for name, col in tile_cols.items()),
        "id",
        "buckets",
        "text",
        "weight"
    )


def _explode_block_indices(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))


@dataclass(frozen=True)
class Comparison:
    """Verifies checkpointed candidates: the output of ``find_candidates`` plus ``text`` and ``weight`` columns."""

    minhash: MinHash
    verify: Verifier
    block_texts: int = BLOCK_TEXTS

    def _in_blocks(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Hash-partition each neighbourhood into blocks.

        Returns ``members`` with a ``block`` index and ``blocks`` count, and (leader, blocks) for the neighbourhoods
        that have more than one block.
        """
        blocks_needed = F.greatest(
            F.count("*") / self.block_texts, F.sum(F.octet_length("text")) / BLOCK_BYTES
        )
        block_counts = members.groupBy("leader").agg(
            F.least(F.ceil(blocks_needed), F.count("*")).alias("blocks")
        )
        multi_block = checkpoint_to_parquet(block_counts.filter(F.col("blocks") > 1))
        with_counts = members.join(multi_block, "leader", "left").fillna(1, "blocks")
        return (
            with_counts.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")),
            multi_block,
        )

    def _compare(self, tiled_df: DataFrame, once: bool) -> DataFrame:
        """Verify each tile's candidate pairs and return one row per text and tile.

        ``other`` is the smallest id in the text's component within the tile; ``links`` sums its matches' weights.
        """
        minhash, verify = self.minhash, self.verify

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tiles in rebatch_by_group(batches, _TILE_KEYS, "text", SLICE_BYTES):
                left, right = _candidate_pairs(tiles, once)
                if len(left):
                    shingles = minhash.shingles(
                        [normalise_text(text) for text in tiles["text"].to_pylist()]
                    )
                    is_match = verify(shingles, left, right)
                    left, right = left[is_match], right[is_match]
                ids = tiles["id"].to_numpy()
                weights = tiles["weight"].to_numpy()
                n_rows = len(tiles)
                roots = union_find(n_rows, left, right)
                min_ids = ids.copy()
                np.minimum.at(min_ids, roots, ids)
                links = np.bincount(left, weights[right], n_rows) + np.bincount(
                    right, weights[left], n_rows
                )
                columns = [tiles["leader"], ids, min_ids[roots], links.astype(np.int64)]
                yield pa.record_batch(columns, ["leader", "id", "other", "links"])

        sorted_df = tiled_df.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "side"
        )
        return checkpoint_to_parquet(
            sorted_df.mapInArrow(
                compare_tiles, "leader long, id long, other long, links long"
            )
        )

    def all_links(self, candidates: DataFrame) -> DataFrame:
        """Return (id, component, links) for each linked text, where ``links`` sums the weights of all its matches.

        Every candidate pair is verified exactly once. The cost is quadratic in neighbourhood size, as the number
        of links can be, but is distributed across tiles.
        """
        members, _ = self._in_blocks(
            candidates.withColumn("leader", F.explode("leaders"))
        )
        block = F.col("block")
        other_block = F.col("facing")
        side = (
            F.when(block < other_block, _LEFT)
            .when(block > other_block, _RIGHT)
            .otherwise(_BOTH)
        )
        replicated = members.withColumn("facing", _explode_block_indices("blocks"))
        edges = self._compare(
            _assign_to_tiles(
                replicated,
                side,
                F.least(block, other_block),
                F.greatest(block, other_block),
            ),
            once=True,
        )
        return connected_components(edges).join(
            edges.groupBy("id").agg(F.sum("links").alias("links")), "id"
        )

    def components(self, candidates: DataFrame) -> DataFrame:
        """Return (id, component) for each linked text, as in ``all_links`` but with fewer comparisons.

        Each block is first compared with itself and its leader. Texts already connected to the leader need not be
        compared with each other, so a large cluster of near-duplicates takes linear time. Only texts not connected
        to the leader are then compared with the other blocks.
        """
        members, multi_block = self._in_blocks(
            candidates.withColumn("leader", F.explode("leaders"))
        )
        is_leader = F.col("id") == F.col("leader")
        target_blocks = F.when(
            is_leader, F.sequence(F.lit(0), F.col("blocks") - 1)
        ).otherwise(F.array("block"))
        block_members = members.withColumn("seat", F.explode(target_blocks))
        edges = self._compare(
            _assign_to_tiles(block_members, _BOTH, F.col("seat"), F.col("seat")),
            once=False,
        )

        unmatched_ids = edges.filter(F.col("other") != F.col("leader")).join(
            multi_block, "leader"
        )
        unmatched_ids = checkpoint_to_parquet(
            unmatched_ids.select("leader", "id", F.col("blocks").alias("all_blocks"))
        )
        if unmatched_ids.count():
            unmatched, _ = self._in_blocks(
                checkpoint_to_parquet(candidates.join(unmatched_ids, "id"))
            )
            neighbours = members.join(
                checkpoint_to_parquet(
                    unmatched.groupBy("leader").agg(
                        F.max("blocks").alias("stray_blocks")
                    )
                ),
                "leader",
            )
            left = _assign_to_tiles(
                unmatched, _LEFT, F.col("block"), _explode_block_indices("all_blocks")
            )
            right = _assign_to_tiles(
                neighbours,
                _RIGHT,
                _explode_block_indices("stray_blocks"),
                F.col("block"),
            )
            edges = edges.unionByName(
                self._compare(left.unionByName(right), once=False)
            )
        return connected_components(edges)
