import itertools
import random

from scorewatch.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_df,
    prose,
    expected_components,
    to_sorted_tuples,
)


def brute_force(docs):
    shingles_by_key = {}
    for doc_id, text in set(docs):
        for line_number, line in enumerate((text or "").split("\n")):
            if normalised := " ".join(line.lower().split()):
                key = (doc_id is not None, doc_id, text, line_number)
                shingles_by_key[key] = {
                    normalised[start : start + 5]
                    for start in range(max(len(normalised) - 4, 1))
                }
    pairs = itertools.combinations(shingles_by_key.items(), 2)
    representatives = expected_components(
        shingles_by_key,
        [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)],
    )
    for doc_id, text in docs:
        lines = [] if text is None else text.split("\n")
        line_keys = [
            (doc_id is not None, doc_id, text, line_number)
            for line_number in range(len(lines))
        ]
        removed = [key[-1] for key in line_keys if representatives.get(key, key) != key]
        deduped_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        yield doc_id, None if text is None else deduped_text, len(lines), removed


def test_matches_brute_force_when_large_buckets_are_split(spark):
    rng = random.Random(0)
    lines = [
        replace_random_words(prose(group, 30), variant, variant % 5)
        for group in range(3)
        for variant in range(70)
    ]
    lines += list(
        itertools.accumulate(
            range(25),
            lambda line, seed: replace_random_words(line, seed, 1),
            initial=prose(9, 30),
        )
    )
    lines += [prose(100 + seed, 6) for seed in range(60)] + [
        "",
        " ",
        "Ok",
        "ok ",
        "OK",
        "é",
        "A  b\r",
        "a b",
    ] * 3
    rng.shuffle(lines)
    docs = [
        (start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    docs += (
        EDGE_CASE_ROWS * 2
        + docs[:2]
        + [
            (700, prose(7, 3000)),
            (701, "new\n" + replace_random_words(prose(7, 3000), 1, 20)),
        ]
    )
    expected = list(brute_force(docs))
    assert 100 < sum(len(row[-1]) for row in expected) < 240
    assert to_sorted_tuples(
        dedup_lines(make_df(spark, docs), block_texts=6).collect()
    ) == to_sorted_tuples(expected)


def test_colliding_columns_are_preserved_or_overwritten(spark):
    schema = (
        "doc_id long, text string, doc string, kept string, rest string, n_lines string"
    )
    long_text = "\n".join(["same line"] * 50_000)
    (row,) = dedup_lines(
        make_df(spark, [(1, long_text, "d", None, "r", "old")], schema)
    ).collect()
    assert row == (1, "same line", "d", None, "r", 50_000, list(range(1, 50_000)))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_df(spark, [])).collect() == []
