import itertools
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorewatch.llm import queries
from scorewatch.llm.pack_plans import (
    best_fit,
    fit_repeats,
    enumerate_patterns,
    plan_packing,
)
from scorewatch.llm.packing import pack, assemble_sequences
from scorewatch.llm.tokens import DEFAULT_FILE, Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, prose, to_sorted_tuples


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE).read_text()


def expected_pieces(tokenizer_json, docs, capacity):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range(len(token_ids), 0, -capacity)[::-1]]
        for piece_index, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                np.array(token_ids[start:end], "<u4").tobytes()
            )


def get_fill_levels(pieces, capacity):
    fill_levels = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fill_levels[piece.sequence_id]
        fill_levels[piece.sequence_id] += piece.length
    assert max(fill_levels.values()) <= capacity
    return fill_levels


def test_encoder_matches_reference_tokenizer(definition):
    rng = random.Random(0)
    texts = [
        "".join(f"a{c}1{c} {c}{c}'s" for c in map(chr, range(start, start + 16)))
        for start in range(0, 0x3100, 16)
    ]
    parts = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "'ll",
        "'T",
        "aaa",
        "!!",
        "1",
        "é",
        "東",
        "한",
        "\xa0",
        "in",
    ]
    texts += ["".join(rng.choices(parts, k=40)) for _ in range(300)] + [
        "a <|endoftext|> b",
        "😀",
        " " * 40_000 + "x",
    ]
    encode = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for text in texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_fit_repeats_satisfies_optimality_conditions():
    patterns = enumerate_patterns(48)
    histogram = np.append(0, np.random.default_rng(0).integers(0, 500, 48))
    repeats = fit_repeats(patterns, histogram)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=49) for pattern in patterns]
    )[:, 1:]
    gradients = packing_matrix @ (histogram[1:] - repeats @ packing_matrix)
    assert (
        repeats.min() >= 0
        and gradients.max() <= 0.01
        and np.abs(gradients[repeats > 0]).max() < 1e-6
    )


@settings(max_examples=120, deadline=None, database=None)
@given(
    st.sampled_from([1, 2, 7, 30, 2051]),
    st.lists(st.tuples(st.floats(0, 1), st.integers(1, 10**10)), max_size=12),
)
def test_plan_covers_length_histogram_exactly(capacity, counts):
    histogram = np.zeros(capacity + 1, np.int64)
    for fraction, count in counts:
        histogram[max(round(fraction * capacity), 1)] += count
    for pattern, repeats in plan_packing(histogram):
        assert repeats > 0 and 0 < sum(pattern) <= capacity
        np.subtract.at(histogram, list(pattern), repeats)
    assert not histogram.any()


def test_planner_finds_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert plan_packing(histogram) == [((4, 3, 3), 600)]
    assert sum(repeats for _, repeats in best_fit(histogram, 10, [])) == 700


def test_edge_case_documents_round_trip_through_packed_sequences(spark, definition):
    docs = (
        [(n, prose(n, n % 23)) for n in range(100)]
        + EDGE_CASE_ROWS * 2
        + [(200, prose(0, 9000)), (201, " a" * 31)]
    )
    docs_df = make_df(
        spark,
        [(*row, "x", None) for row in docs],
        "doc_id long, text string, length string, offset string",
    )
    packed_df = pack(docs_df, capacity=32)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert to_sorted_tuples(piece[:5] for piece in pieces) == to_sorted_tuples(
        expected_pieces(definition, docs, 32)
    )
    assert get_fill_levels(pieces, 32) == {
        sequence_id: len(token_bytes) // 4
        for sequence_id, token_bytes in sequences.items()
    }
    for piece in pieces:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )


def test_empty_input_returns_no_pieces(spark):
    assert pack(make_df(spark, [])).collect() == []


def test_query_packs_provided_dataset_within_one_percent_of_lower_bound(
    spark, small_dir, definition
):
    docs = (
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert to_sorted_tuples(piece[:5] for piece in pieces) == to_sorted_tuples(
        expected_pieces(definition, docs, 1024)
    )
    fill_levels = get_fill_levels(pieces, 1024)
    assert len(fill_levels) < 1.01 * fill_levels.total() / 1024
