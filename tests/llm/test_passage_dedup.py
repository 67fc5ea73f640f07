import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorewatch.llm import queries
from scorewatch.llm.passage_dedup import CLAUSE_WORDS, dedup_passages, split_units
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, prose, to_sorted_tuples


def dedup_texts(spark, texts, **options):
    return [
        row.text
        for row in dedup_passages(make_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    ]


def repeated_offsets(texts, unit_type, min_words):
    """Yield, per text, the character offsets in runs of previously seen units totalling at least ``min_words`` words."""
    seen = set()
    for text in texts:
        offsets = set()
        for is_duplicate, run in itertools.groupby(
            split_units(text, unit_type),
            lambda unit: (*unit[2],) in seen or seen.add((*unit[2],)),
        ):
            starts, ends, words = zip(*run, strict=True)
            if is_duplicate and sum(map(len, words)) >= min_words:
                offsets.update(range(starts[0], ends[-1]))
        yield offsets


def less(text, offsets):
    return "".join(
        character for offset, character in enumerate(text) if offset not in offsets
    )


def test_line_dedup_matches_sequential_scan(spark):
    rng = random.Random(0)
    docs = [
        (n, "".join(prose(rng.randrange(150), 3) + "\n" for _ in range(n % 7)))
        for n in range(80)
    ]
    docs += [(80, "again\n" * 50_000)]
    seen, expected = set(), []
    for doc_id, text in docs:
        deduped_text = "".join(
            line
            for line in text.splitlines(True)
            if line not in seen and not seen.add(line)
        )
        expected.append((doc_id, deduped_text, len(text) - len(deduped_text)))
    expected += [(*row, 0) for row in EDGE_CASE_ROWS * 2]
    result_df = dedup_passages(
        make_df(spark, docs[::-1] + EDGE_CASE_ROWS * 2), unit="line", min_words=1
    ).drop("spans")
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "unit, end", [("clause", "\n"), ("line", "\n"), ("paragraph", "\n\n")]
)
def test_removes_short_duplicate_lines_paragraphs_and_documents(spark, unit, end):
    footer = prose(0, 9) + end
    bodies = [prose(seed, 7) + end for seed in range(1, 4)]
    first_text = bodies[0] + footer + "Home"
    texts = [
        first_text,
        footer + bodies[1] + "HOME" + end + bodies[2] + bodies[1],
        first_text,
        "Home",
    ]
    assert dedup_texts(spark, texts, unit=unit) == [
        first_text,
        bodies[1] + bodies[2],
        "",
        "",
    ]


def test_keeps_first_occurrence_of_line_made_of_duplicate_clauses(spark):
    texts = [
        "Read more. Share this.",
        "Read more.",
        "Share this. Read more.",
        "Read more.",
    ]
    assert dedup_texts(spark, texts) == [*texts[:3], ""]


def test_merges_duplicate_line_and_adjacent_duplicate_clauses_into_one_span(spark):
    passage = f"{prose(0, 8)}\n{prose(1, 20)}\n{prose(2, 8)}. "
    prefix = f"{prose(3, 5)}. "
    suffix = prose(4, 5)
    docs_df = make_df(
        spark, [(1, f"Once: {passage}The end."), (2, prefix + passage + suffix)]
    )
    second = dedup_passages(docs_df).orderBy("doc_id").collect()[1]
    assert second[1:] == (
        prefix + suffix,
        len(passage),
        [(len(prefix), len(prefix + passage))],
    )


def test_removes_inline_passage_at_exact_offsets_and_keeps_common_phrases(spark):
    passage = "".join(f"{prose(seed, 6)}{'.,'[seed % 2]} " for seed in range(9))
    prefix = f"😀 Read more. {prose(20, 9)}. "
    suffix = prose(21, 9)
    docs_df = make_df(
        spark,
        [
            (1, f"Read more. {prose(22, 5)}: {passage}The end."),
            (2, prefix + passage.upper() + suffix),
        ],
    )
    first, second = dedup_passages(docs_df).orderBy("doc_id").collect()
    assert (first.n_removed, first.spans) == (0, [])
    assert (second.text, second.spans) == (
        prefix + suffix,
        [(len(prefix), len(prefix + passage))],
    )


def test_removes_fifty_word_duplicates_regardless_of_punctuation(spark):
    rng, texts, interiors = random.Random(0), [], []
    for seed in range(200):
        words = [
            word + "," * (rng.random() < seed % 4 / 20)
            for word in prose(seed, 50).split()
        ]
        interiors.append(" ".join(words[CLAUSE_WORDS:-CLAUSE_WORDS]))
        texts += [
            " ".join([prose(rng.random(), 25), *words, prose(rng.random(), 25)])
            for _ in range(2)
        ]
    actual = dedup_texts(spark, texts)
    assert actual[::2] == texts[::2]
    for interior, original, deduped in zip(
        interiors, texts[1::2], actual[1::2], strict=True
    ):
        assert interior not in deduped and len(deduped.split()) <= 70
        assert (deduped.split()[:25], deduped.split()[-25:]) == (
            original.split()[:25],
            original.split()[-25:],
        )


@given(
    st.lists(
        st.sampled_from(["a ", "B\t", "ﬁn  ", "x¨y ", "東京\u3000", "😀 ", "end. "]),
        min_size=1,
        max_size=80,
    )
)
def test_clause_units_respect_word_limit_and_cover_text(words):
    text = "".join(words)
    clauses = [text[start:end] for start, end, _ in split_units(text, "clause")]
    assert "".join(clauses) == text and all(
        0 < len(clause.split()) <= CLAUSE_WORDS for clause in clauses
    )


def test_normalises_paragraphs_and_respects_custom_rank(spark):
    texts = ["The ﬁrst\nparagraph\n\nown", "other\n \nthe  FIRST paragraph"]
    assert dedup_texts(spark, texts, unit="paragraph", min_words=1) == [
        texts[0],
        "other\n \n",
    ]
    assert dedup_texts(
        spark, texts, unit="paragraph", min_words=1, rank=-F.col("doc_id")
    ) == ["own", texts[1]]


def test_handles_ties_empty_input_and_column_name_collisions(spark):
    rows = [(1, "same\nx", "c", "old"), (1, "same\ny", None, "old")]
    result_df = dedup_passages(
        make_df(spark, rows, "doc_id long, text string, cut string, spans string"),
        min_words=1,
    )
    assert result_df.columns == ["doc_id", "text", "cut", "n_removed", "spans"]
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 5]
    assert dedup_texts(spark, []) == []


def test_query_empties_duplicate_documents_in_provided_dataset(spark, tiny_dir):
    deduped_by_id = {
        row.doc_id: row.text
        for row in queries.deduplicated_passages(spark, tiny_dir).collect()
    }
    docs = queries.read(spark, tiny_dir, "documents").orderBy("doc_id").collect()
    first_id_by_text = {}
    duplicates = [
        row
        for row in docs
        if first_id_by_text.setdefault(row.text, row.doc_id) != row.doc_id
    ]
    assert {deduped_by_id[row.doc_id] for row in duplicates} == {""}

    texts = [row.text for row in docs]
    deduped_texts = [deduped_by_id[row.doc_id] for row in docs]
    line_offsets = list(repeated_offsets(texts, "line", 1))
    clause_offsets = list(repeated_offsets(texts, "clause", 30))
    assert deduped_texts == list(
        map(less, texts, map(set.union, line_offsets, clause_offsets))
    )
    assert sum(
        deduped == less(text, offsets)
        for deduped, text, offsets in zip(
            deduped_texts, texts, line_offsets, strict=True
        )
    ) > 0.75 * len(docs)
