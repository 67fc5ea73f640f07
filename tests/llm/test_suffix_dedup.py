import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewatch.llm import queries
from scorewatch.llm.suffix_array import lcp_array, suffix_array
from scorewatch.llm.suffix_dedup import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_df,
    prose,
    to_sorted_tuples,
)

repeated_byte_runs = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"cba"]), st.integers(1, 15)
    )
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.binary(max_size=40)
    | repeated_byte_runs.map(
        lambda runs: b"".join(chunk * count for chunk, count in runs)
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    suffixes = [text[start:] for start in order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected = [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise([b"", *suffixes])
    ]
    assert lcp_array(data, order).tolist() == expected


def brute_force(docs, length):
    texts = [(text or "").encode() for _, text in docs]
    ngram_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(docs, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if ngram_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        spans = list(zip(boundaries[::2], boundaries[1::2], strict=True))
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


@pytest.mark.parametrize(
    "group_bytes", [1 << 20, 300], ids=["ordinary", "crowded anchors"]
)
def test_remove_repeats_matches_brute_force(spark, group_bytes):
    rng = random.Random(0)
    phrase = prose(1, 12).replace("é", "e")
    texts = [
        f"{prose(100 + n, 4)}{n}{phrase[: 25 + n % 30]}{n}{prose(200 + n, 4)}"
        for n in range(40)
    ]
    texts += [replace_random_words(prose(2, 80), seed, 3) for seed in range(6)] + [
        f"{prose(3, 9)}|{prose(4, 5)}|{prose(3, 9)}"
    ]
    texts += [
        "x" * 40,
        "y" * 41,
        "<" + "東京" * 3000 + ">",
        "ab" * 21,
        "c" * 39,
        "c" * 39,
    ]
    long_text = prose(5, 25_000).replace("é", "e")
    texts += [long_text, long_text[2**17 - 30 : 2**17 + 30]]
    texts += ["".join(rng.choices("01", [9, 1], k=200)) for _ in range(10)]
    full_text = prose(6, 8)[:44]
    docs = (
        list(enumerate([*texts, full_text, full_text[:22], full_text[22:]]))
        + EDGE_CASE_ROWS
        + [(None, prose(7, 10))] * 2
    )
    docs_df = make_df(
        spark,
        [(*row, "a", None) for row in docs],
        "doc_id long, text string, data string, owner string",
    )
    actual = remove_repeats(docs_df, length=40, group_bytes=group_bytes).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force(docs, 40))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_df(spark, [])).collect() == []


def test_repeated_bytes_query_matches_brute_force_on_source_table(spark, tiny_dir):
    docs = queries.read(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(docs, 400)
    ]
    assert any(row[2] for row in expected)
    assert to_sorted_tuples(
        queries.repeated_bytes(spark, tiny_dir).collect()
    ) == to_sorted_tuples(expected)
