"""Heuristic quality rules, evaluated as a short-circuit cascade of native Spark SQL expressions.

Each rule's run time and rejection count are measured on a sample. The rule with the most rejections per second runs
first, and each rule is evaluated only on documents that passed all earlier ones. Rule order does not affect which
documents are rejected.
"""

import re
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.frames import let, checkpoint_to_parquet, unwrap_rows, wrap_rows

_WORD = r"[^\x20\x09-\x0D]+"
BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Common English terms of abuse.
ABUSIVE_WORDS = tuple(
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum scumbag"
    " stupid trash worthless".split()
)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(lines, lambda values: F.size(values) - F.size(F.array_distinct(values)))


def _elements_with_duplicate_key(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same ``key`` as an adjacent element."""

    def find_duplicates(values: Column) -> Column:
        return F.filter(
            values,
            lambda x, i: key(x).isin(
                key(F.get(values, i - 1)), key(F.get(values, i + 1))
            ),
        )

    return let(sorted_array, find_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is cheap, so each trigram's hash and position are packed into one long. Only trigrams with a
    duplicate hash are then sorted and compared as text.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def to_trigram_struct(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at")
        )

    positions = F.sequence(F.lit(0), F.size(words) - 3)
    packed = F.transform(
        positions,
        lambda pos: F.shiftleft(F.xxhash64(*get_trigram(pos)), 32).bitwiseOR(pos),
    )
    candidates = _elements_with_duplicate_key(
        F.sort_array(packed), lambda x: F.shiftright(x, 32)
    )
    trigrams = F.transform(
        candidates, lambda x: to_trigram_struct(x.bitwiseAND(0xFFFFFFFF).cast("int"))
    )
    duplicates = _elements_with_duplicate_key(
        F.sort_array(trigrams), lambda trigram: trigram["words"]
    )
    covered_positions = F.flatten(
        F.transform(
            duplicates, lambda trigram: F.sequence(trigram["at"], trigram["at"] + 2)
        )
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


class Signals:
    """Quality signals for a text, as column expressions. Signals in ``precomputed`` are reused."""

    def __init__(
        self,
        text: Column,
        words: Column,
        precomputed: Mapping[str, Column] | None = None,
    ):
        self.text, self.words = text, words
        self._measures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": self.count("[#*$%&|<>]"),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
            **(precomputed or {}),
        }

    def __getitem__(self, name: str) -> Column:
        return self._measures[name].cast("long")

    def count(self, pattern: str) -> Column:
        """Count the matches of a Java regular expression in the text."""
        return F.regexp_count(self.text, F.lit(pattern)).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a document when true."""

    name: str
    rejects: Callable[[Signals], Column]


def blocked_words_rule(words: Sequence[str], min_hits: int = 2) -> Rule:
    """Build a rule rejecting text with at least ``min_hits`` case-insensitive, whole-word matches of ``words``."""
    pattern = r"(?<![\p{L}\p{N}])(?:%s)(?![\p{L}\p{N}])" % "|".join(
        re.escape(word.lower()) for word in words
    )

    def count_matches(lowered: Column) -> Column:
        # A substring search is much cheaper than the regex and rules out most texts.
        present = F.exists(
            F.lit([word.lower() for word in words]).cast("array<string>"),
            lambda w: lowered.contains(w),
        )
        return F.when(present, F.regexp_count(lowered, F.lit(pattern))).otherwise(0)

    return Rule(
        "blocked_words", lambda s: let(F.lower(s.text), count_matches) >= min_hits
    )


BASE_RULES = (
    Rule("too_short", lambda s: s["n_words"] < 50),
    Rule("repeated_phrases", lambda s: 100 * s["n_repeat_words"] > 50 * s["n_words"]),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "word_length",
        lambda s: ~F.try_divide(s["word_chars"], s["n_words"]).between(3, 12),
    ),
    Rule("symbols", lambda s: s["n_symbols"] > 0.2 * s["n_words"]),
    Rule(
        "repeated_lines",
        lambda s: s["n_dup_lines"] > 0.5 * F.size(F.split(s.text, "\n+")),
    ),
    Rule("capitals", lambda s: s.count(r"\p{Lu}") > 0.5 * s["word_chars"]),
    Rule("digits", lambda s: s.count("[0-9]") > 0.3 * s["word_chars"]),
    blocked_words_rule(ABUSIVE_WORDS),
)


def _with_signals(text: Column, build_expr: Callable[[Signals], Column]) -> Column:
    non_null_text = F.coalesce(text, F.lit(""))
    return let(
        F.regexp_extract_all(non_null_text, F.lit(_WORD), 0),
        lambda words: build_expr(Signals(non_null_text, words)),
    )


def _first_rejection(signals: Signals, rules: Sequence[Rule]) -> Column:
    """Return the name of the first rejecting rule, or null. ``coalesce`` short-circuits the remaining rules."""
    return F.coalesce(
        *(F.when(rule.rejects(signals), rule.name) for rule in rules),
        F.lit(None).cast("string")
    )


def order_rules_by_efficiency(
    costs: Sequence[float], outcome_counts: Mapping[tuple[bool, ...], int]
) -> list[int]:
    """Order rule indices by rejections per unit cost, counting only documents that pass the earlier rules.

    ``outcome_counts`` maps each combination of per-rule rejection flags to its document count.
    """
    order, remaining = [], list(range(len(costs)))
    while remaining:
        rejections = {
            i: sum(count for outcome, count in outcome_counts.items() if outcome[i])
            for i in remaining
        }
        best_idx = max(remaining, key=lambda i: (rejections[i] / costs[i], -costs[i]))
        order.append(best_idx)
        remaining.remove(best_idx)
        outcome_counts = {
            outcome: count
            for outcome, count in outcome_counts.items()
            if not outcome[best_idx]
        }
    return order


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 500
) -> list[Rule]:
    """Order ``rules`` by their efficiency on a random sample of at most ``sample_rows`` documents."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = checkpoint_to_parquet(
        docs.select("text").sample(fraction, seed=0).limit(sample_rows)
    )

    def time_expression(build_expr: Callable[[Signals], Column]) -> float:
        writer = (
            sample.select(_with_signals(F.col("text"), build_expr))
            .write.format("noop")
            .mode("overwrite")
        )
        start = time.perf_counter()
        writer.save()
        return time.perf_counter() - start

    # Count rejections first to warm up the JVM, so the rules are already compiled when they are timed.
    outcome_col = _with_signals(
        F.col("text"), lambda s: F.array(*(rule.rejects(s) for rule in rules))
    )
    counts = (
        sample.select(outcome_col.alias("verdict")).groupBy("verdict").count().collect()
    )
    overhead = min(time_expression(lambda s: s["n_words"]) for _ in range(2))
    costs = [
        max(time_expression(rule.rejects) - overhead, overhead / 100) for rule in rules
    ]
    return [
        rules[i]
        for i in order_rules_by_efficiency(
            costs, {tuple(outcome): count for outcome, count in counts}
        )
    ]


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 500
) -> DataFrame:
    """Return the rows that pass all rules, unchanged. A signal is computed only for documents that reach its rule.

    Null text is treated as empty, which the default rules reject. Duplicate rows are all kept or all rejected.
    """
    cascade = plan_cascade(docs, rules, sample_rows)
    return docs.filter(
        _with_signals(F.col("text"), lambda s: _first_rejection(s, cascade)).isNull()
    )


def evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 500
) -> DataFrame:
    """Annotate every row with its base signals and the result of the rule cascade.

    Words are split on ASCII whitespace. The signals are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters in ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` is true if the row fails any of ``BASE_RULES``,
    and ``kept`` is true if it passes all ``rules``. ``rejected_by`` names the first rejecting rule, so it depends
    on the measured rule order when a row fails several.

    Null or empty text has 0 for every signal and counts as too short. Duplicate rows get the same result.
    """
    cascade = plan_cascade(docs, rules, sample_rows)

    def build_report(signals: Signals) -> Column:
        def add_rule_results(base: Column) -> Column:
            precomputed = Signals(
                signals.text, signals.words, {name: base[name] for name in BASE_SIGNALS}
            )
            report = base.withField(
                "base_failed", _first_rejection(precomputed, BASE_RULES).isNotNull()
            )
            return report.withField(
                "rejected_by", _first_rejection(precomputed, cascade)
            )

        return let(
            F.struct(*(signals[name].alias(name) for name in BASE_SIGNALS)),
            add_rule_results,
        )

    result_cols = (*BASE_SIGNALS, "base_failed", "rejected_by")
    # Using a generator (inline) computes the report once, however many of its fields are selected or filtered on.
    rows = wrap_rows(docs, *result_cols, "kept").select(
        "row", F.inline(F.array(_with_signals(F.col("row.text"), build_report)))
    )
    return unwrap_rows(
        rows,
        F.col("row.text"),
        *result_cols,
        F.col("rejected_by").isNull().alias("kept")
    )
