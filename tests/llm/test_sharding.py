import zlib
from collections import Counter

import numpy as np
import pytest

from scorewatch.llm import queries
from scorewatch.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, prose, to_sorted_tuples

DOCS = [(doc_id, prose(doc_id, 3)) for doc_id in range(1000)]


def assert_balanced_and_contiguous(sharded_rows, num_shards):
    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    expected = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in sharded_rows) == expected


@pytest.mark.parametrize(
    "docs",
    [DOCS + EDGE_CASE_ROWS * 2 + [(5000, prose(0, 100_000))], DOCS[:3]],
    ids=["odd", "few"],
)
def test_writes_each_row_exactly_once(spark, tmp_path, docs):
    sharded_rows = write_shards(
        make_df(spark, docs), str(tmp_path / "shards"), 5
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in sharded_rows
    ) == to_sorted_tuples(docs)
    assert_balanced_and_contiguous(sharded_rows, 5)
    assert len(list(tmp_path.glob("shards/shard=*"))) == min(5, len(docs))


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(docs_df, seed):
        return [
            row.doc_id
            for row in sorted(
                shuffle_into_shards(docs_df, 2, seed=seed).collect(),
                key=lambda r: r[2:],
            )
        ]

    shuffled_ids = get_shuffled_ids(make_df(spark, DOCS), 1)
    assert (
        shuffled_ids
        == get_shuffled_ids(make_df(spark, DOCS[::-1]).repartition(7), 1)
        != get_shuffled_ids(make_df(spark, DOCS), -2)
    )
    assert abs(np.corrcoef(shuffled_ids, range(len(shuffled_ids)))[0, 1]) < 0.1
    assert 0.45 < np.mean(np.diff(shuffled_ids) > 0) < 0.55


def test_distributes_heavily_duplicated_row_across_all_shards(spark):
    sharded_rows = shuffle_into_shards(
        make_df(spark, DOCS + [(None, "same")] * 500), 4, bucket_bytes=4000
    ).collect()
    assert_balanced_and_contiguous(sharded_rows, 4)
    duplicates_per_shard = Counter(
        row.shard for row in sharded_rows if row.doc_id is None
    )
    assert duplicates_per_shard.total() == 500 and all(
        90 < duplicates_per_shard[shard] < 160 for shard in range(4)
    )


def test_handles_empty_input_and_column_name_collisions(spark, tmp_path):
    assert write_shards(make_df(spark, []), str(tmp_path / "none"), 3).collect() == []
    schema = "doc_id long, text string, bucket string, draw string, shard string, `a.b` string"
    sharded_rows = shuffle_into_shards(
        make_df(spark, [(1, "t", "b", "d", "old", None)], schema), 1
    ).collect()
    assert sharded_rows == [(1, "t", "b", "d", None, 0, 0)]


def test_manifest_matches_provided_dataset(spark, tiny_dir):
    manifest = queries.shard_manifest(spark, tiny_dir).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read(spark, tiny_dir, "documents").collect()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples(row[:4] for row in manifest) == to_sorted_tuples(expected)
    assert_balanced_and_contiguous(manifest, 16)
