import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewatch.llm import queries
from scorewatch.llm.decontamination import SuffixAutomaton, decontaminate
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, prose, to_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, window=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window, 0) + bool(words)):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


short_word_lists = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(short_word_lists, max_size=5), short_word_lists, st.integers(1, 5))
def test_automaton_returns_item_ids_and_longest_match_per_window(items, words, window):
    def find_items_containing(ngram):
        return {n for n, item in enumerate(items) if b"".join(ngram) in b"".join(item)}

    expected = []
    for end in range(1, len(words) + 1):
        for start in range(end):
            if item_ids := {
                n
                for n in find_items_containing(words[start:end])
                if min(window, len(items[n])) == end - start
            }:
                longest_match = max(
                    end - match_start
                    for match_start in range(end)
                    if find_items_containing(words[match_start:end])
                )
                expected.append((start, end, longest_match, sorted(item_ids)))
    actual = SuffixAutomaton(list(enumerate(items)), window).matches(words)
    assert sorted((*match, sorted(item_ids)) for *match, item_ids in actual) == sorted(
        expected
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_counts_match_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    rng = random.Random(1)

    def generate_text(num_words):
        return "".join(
            rng.choice(["Ab", "aB", "É", "é", "7"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(num_words)
        )

    items = [(n, generate_text(rng.randint(3, 16))) for n in range(11)]
    items += [
        (None, "Without an ID"),
        (3, "the other"),
        (20, None),
        (21, "?!"),
        items[0],
    ]
    docs = (
        [(n, generate_text(rng.randint(0, 60))) for n in range(60)]
        + EDGE_CASE_ROWS * 2
        + [(70, generate_text(40_000))]
    )
    result_df = decontaminate(
        make_df(spark, docs),
        make_df(spark, items, ITEM_SCHEMA),
        window=5,
        block_bytes=block_bytes,
    )
    actual = result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force(docs, items, 5))


def test_removes_matches_and_drops_heavily_contaminated_documents(spark):
    item = prose(1, 14)
    prefix = prose(2, 30) + " é😀 ("
    suffix = ") " + prose(3, 30)
    nine_words = " ".join(item.split()[:9])
    docs_df = make_df(
        spark,
        [(1, prefix + item + suffix), (2, f"Q: {item}?"), (3, prefix + nine_words)],
    )
    trimmed, contaminated, clean = (
        decontaminate(docs_df, make_df(spark, [(5, item)], ITEM_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert (trimmed.text, trimmed.longest_match, trimmed.dropped) == (
        prefix + suffix,
        14,
        False,
    )
    assert trimmed.spans == [(len(prefix), len(prefix + item))]
    assert (contaminated.text, contaminated.dropped) == ("Q: ?", True)
    assert (clean.text, clean.spans, clean.dropped) == (prefix + nine_words, [], False)


def test_handles_empty_input_and_column_name_collisions(spark):
    schema = "doc_id long, text string, row string, found string, N_HIT string"
    docs_df = make_df(spark, [(1, None, "r", "f", "old")], schema)
    (row,) = decontaminate(docs_df, make_df(spark, [], ITEM_SCHEMA)).collect()
    assert (row.text, row.row, row.found, row.n_hit, row.dropped) == (
        None,
        "r",
        "f",
        0,
        False,
    )
    assert (
        decontaminate(
            make_df(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_brute_force_on_provided_dataset(spark, small_dir):
    docs = (
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force(
            docs, queries.read(spark, small_dir, "benchmark").collect()
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(
        queries.benchmark_overlap(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)
