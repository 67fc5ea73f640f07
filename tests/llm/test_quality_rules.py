import random
import re
from collections import Counter

from pyspark.sql import functions as F

from scorewatch.llm import queries
from scorewatch.llm.quality_rules import (
    BASE_RULES,
    BASE_SIGNALS,
    Rule,
    order_rules_by_efficiency,
    evaluate_rules,
    filter_by_rules,
    plan_cascade,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, prose, to_sorted_tuples

CLEAN_TEXT = prose(0, 120)
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repeated_phrases": " ".join([prose(2, 20)] * 4),
    "word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "\n".join(prose(seed, 12) + "\nmenu\nmenu" for seed in range(10)),
    "capitals": CLEAN_TEXT.upper(),
    "digits": " ".join(str(number) for number in range(1000, 1100)),
    # The insults are synthetic test data.
    "blocked_words": f"You IDIOT, {CLEAN_TEXT} you moron!",
}


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_quality_signals_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "😀",
        "é#",
        "<|>",
        " ",
        " ",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
    ]
    docs = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 400))))
        for doc_id in range(150)
    ]
    docs += EDGE_CASE_ROWS * 2 + [
        (200, "a a a"),
        (201, "a a a a"),
        (202, prose(1, 60_000) + " x y z" * 9000),
    ]
    actual = (
        evaluate_rules(make_df(spark, docs), BASE_RULES)
        .select("doc_id", *BASE_SIGNALS, "base_failed", "kept")
        .collect()
    )
    assert to_sorted_tuples(row[:-1] for row in actual) == to_sorted_tuples(
        (doc_id, *brute_force(text)) for doc_id, text in docs
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_each_rule_rejects_low_quality_text_and_filter_is_consistent(spark):
    valid_texts = [
        CLEAN_TEXT,
        CLEAN_TEXT,
        f"{CLEAN_TEXT} an oxymoron, idiotic; take out the trash",
    ]
    docs_df = make_df(
        spark, list(enumerate([*LOW_QUALITY_TEXTS.values(), None, *valid_texts]))
    )
    actual = evaluate_rules(docs_df).orderBy("doc_id").collect()
    assert [row.rejected_by for row in actual] == [
        *LOW_QUALITY_TEXTS,
        "too_short",
        None,
        None,
        None,
    ]
    assert [
        row.text for row in filter_by_rules(docs_df).orderBy("doc_id").collect()
    ] == valid_texts


def test_orders_rules_by_marginal_rejections_per_cost():
    outcome_counts = {
        (True, True, False, False): 50,
        (True, False, False, False): 10,
        (False, False, True, False): 8,
    }
    assert order_rules_by_efficiency([4.0, 1.0, 1.0, 0.1], outcome_counts) == [
        1,
        2,
        0,
        3,
    ]
    assert order_rules_by_efficiency([3.0, 1.0, 2.0], {}) == [1, 2, 0]


def test_cascade_short_circuits_on_first_rejection(spark):
    noop_rule = Rule("idle", lambda s: s["n_repeat_words"] < 0)
    too_short_rule = BASE_RULES[0]
    docs_df = make_df(spark, [(1, "short"), (2, CLEAN_TEXT)])
    assert plan_cascade(docs_df, [noop_rule, too_short_rule]) == [
        too_short_rule,
        noop_rule,
    ]

    raising_rule = Rule(
        "trap",
        lambda s: F.when(
            s.text == "fatal", F.raise_error("reached").cast("boolean")
        ).otherwise(False),
    )
    unsampled_df = spark.range(5000).select(
        F.when(F.col("id") == 4321, "fatal").otherwise("short").alias("text")
    )
    assert (
        filter_by_rules(
            unsampled_df, [raising_rule, too_short_rule], sample_rows=20
        ).count()
        == 0
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    assert (
        evaluate_rules(make_df(spark, []), BASE_RULES).collect()
        == filter_by_rules(make_df(spark, []), BASE_RULES).collect()
        == []
    )
    schema = "doc_id long, text string, row string, kept string, n_words string"
    docs_df = make_df(spark, [(1, CLEAN_TEXT, "r", "old", "old")], schema)
    (row,) = evaluate_rules(docs_df, BASE_RULES).collect()
    assert (row.row, row.kept, row.n_words) == ("r", True, 120)


def test_query_matches_labels_without_python_udfs_or_shuffles(spark, small_dir):
    result_df = queries.quality_verdicts(spark, small_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    labelled_rows = (
        result_df.join(queries.read(spark, small_dir, "labels"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert all(row.kept for row in labelled_rows if row.quality and not row.toxic)
    assert not any(row.kept for row in labelled_rows if not row.quality)
