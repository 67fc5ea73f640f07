import zlib

import numpy as np
import pytest

from scorewatch.llm import queries
from scorewatch.llm.language_id import LanguageModel, NgramHasher
from tests.llm.corpus import make_df

LABELLED_SCHEMA = "text string, lang string"


def test_matrix_product_equals_normalised_shared_ngram_count():
    def get_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }

    hasher = NgramHasher(longest=3, bits=20)
    texts = ["banana band", "a nan", "東京"]
    packed = np.packbits([hasher.presence(text) for text in texts], axis=1)
    expected = [
        [
            len(get_ngrams(a) & get_ngrams(b))
            / (len(get_ngrams(a)) * len(get_ngrams(b))) ** 0.5
            for b in texts
        ]
        for a in texts
    ]
    assert hasher.products(texts, hasher.columns(packed)) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_learns_rare_language_and_handles_edge_case_texts(spark):
    training_rows = [(f"the quick brown fox number {n}", "en") for n in range(300)] + [
        ("the same again", "en")
    ] * 300
    training_rows += [
        ("быстрая бурая лиса", "ru"),
        (None, "de"),
        ("123", "fr"),
        ("unlabelled", None),
    ]
    model = LanguageModel.fit(
        make_df(spark, training_rows, LABELLED_SCHEMA), per_language=20, landmarks=8
    )
    assert model.languages == ["en", "ru"]

    texts = [
        "THE BROWN FOX",
        "бурая лиса",
        "бурая лиса",
        "." * 500_000 + " быстрая лиса",
        None,
        "",
        "12 + 3 😀",
    ]
    rows = [(None, text, index, "old") for index, text in enumerate(texts)]
    predictions = model.predict(
        make_df(spark, rows, "doc_id long, text string, guess int, score string")
    ).orderBy("guess")
    predictions = predictions.collect()
    assert [row.lang_pred for row in predictions] == [
        "en",
        "ru",
        "ru",
        "ru",
        "und",
        "und",
        "und",
    ]
    assert all(0 < row.score <= 1 for row in predictions[:4]) and not any(
        row.score for row in predictions[4:]
    )
    assert model.predict(make_df(spark, [])).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    model = LanguageModel.fit(make_df(spark, [], LABELLED_SCHEMA))
    assert model.predict(make_df(spark, [(1, "words")])).collect() == [
        (1, "words", "und", 0.0)
    ]


def test_held_out_accuracy_on_provided_dataset(spark, small_dir):
    docs_df = queries.read(spark, small_dir, "documents")
    rows = (
        queries.document_languages(spark, small_dir).join(docs_df, "doc_id").collect()
    )
    assert len(rows) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
