"""Fuzzy line deduplication with MinHash.

Exact duplicates are merged by digest. LSH banding on character shingles finds candidates among the distinct lines,
which are verified by exact Jaccard similarity and clustered with union-find. One line is kept per component.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.frames import (
    document_key,
    let,
    checkpoint_to_parquet,
    checkpoint_with_ids,
    checkpoint_and_clean_up,
    unwrap_rows,
    wrap_rows,
)
from scorewatch.llm.minhash import MinHash, Shingles
from scorewatch.llm.neighbourhoods import (
    BLOCK_TEXTS,
    Comparison,
    find_candidates,
    checkpoint_candidates,
)

SIGNATURE_SIZE = 168
# Matches any character that Python's str.split does not treat as whitespace.
_NON_WHITESPACE_PATTERN = r"[^\p{IsWhite_Space}\x1C-\x1F]"


def _distinct_lines(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (id, keys, doc, line_no) for the first occurrence of each distinct non-blank line."""
    keyed_docs = docs.select(document_key(), "text")
    lines = keyed_docs.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    signatures = lines.select(
        "doc", "line_no", minhash.sign("line").alias("signed")
    ).filter(F.col("signed").isNotNull())
    first_lines = signatures.groupBy("signed.digest").agg(
        F.min(F.struct("doc", "line_no", "signed.keys")).alias("earliest")
    )
    return checkpoint_with_ids(first_lines.select("earliest.*"))


def _with_text(candidates: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    candidate_lines = candidates.join(lines.select("id", "doc", "line_no"), "id")
    lines_by_doc = candidate_lines.groupBy("doc").agg(
        F.collect_list(F.struct("line_no", *candidates.columns)).alias("wanted")
    )
    texts = docs.select(document_key(), "text").join(lines_by_doc, "doc")

    def attach_line_text(doc_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda line: line.withField("text", doc_lines[line["line_no"]])
        )

    lines_with_text = texts.select(
        "doc", F.inline(let(F.split("text", "\n"), attach_line_text))
    )
    return checkpoint_candidates(lines_with_text.withColumn("weight", F.lit(1)))


def _retained_line_numbers(lines: DataFrame, linked_lines: DataFrame) -> DataFrame:
    """Return (doc, kept), listing the numbers of the distinct ``lines`` that are unlinked or first in a component."""
    linked_lines = checkpoint_to_parquet(linked_lines)
    first_lines = (
        linked_lines.groupBy("component")
        .agg(F.min(F.struct("doc", "line_no")).alias("place"))
        .select("place.*")
    )
    sources = {"distinct": lines, "linked": linked_lines, "earliest": first_lines}
    line_number_dfs = (
        df.select("doc", F.col("line_no").alias(name)) for name, df in sources.items()
    )
    by_doc = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), line_number_dfs
    ).groupBy("doc")
    unlinked = F.array_except(F.collect_list("distinct"), F.collect_list("linked"))
    return by_doc.agg(F.concat(unlinked, F.collect_list("earliest")).alias("kept"))


def _filter_lines(text: Column, retained_indices: Column) -> Column:
    def remove_duplicates(lines: Column) -> Column:
        indices = F.transform(lines, lambda _, i: i)

        def build_result(removed_indices: Column) -> Column:
            retained_lines = F.transform(
                F.array_except(indices, removed_indices), lambda i: lines[i]
            )
            return F.struct(
                F.array_join(retained_lines, "\n").alias("rest"),
                F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
                F.coalesce(removed_indices, F.array()).alias("removed_lines"),
            )

        return let(
            F.filter(
                F.array_except(indices, retained_indices),
                lambda i: lines[i].rlike(_NON_WHITESPACE_PATTERN),
            ),
            build_result,
        )

    return let(F.split(text, "\n"), remove_duplicates)


def dedup_lines(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
    signature_size: int = SIGNATURE_SIZE,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Remove each line that is linked, directly or transitively, to an earlier line. Every input row is returned.

    Lines are split on ``\\n`` and ordered by document, then position. Two lines are linked if, after lowercasing and
    collapsing whitespace, their sets of ``width``-character shingles have a Jaccard similarity of at least
    ``threshold``. There are no false positives; a pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. A larger ``signature_size`` achieves the same recall
    with fewer false candidates, which pays off as the corpus grows.

    In the output, ``text`` holds the remaining lines, ``n_lines`` is the original line count and ``removed_lines``
    lists the zero-based indices of the removed lines.

    Blank lines are always kept. A null text stays null and has no lines. Rows with the same id and text are treated
    as one document, and each gets that document's result.
    """
    minhash = MinHash.reaching("character", width, threshold, recall, signature_size)

    def verify_pairs(
        shingles: Shingles, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return shingles.jaccard(left, right) >= threshold

    def find_retained_lines() -> DataFrame:
        lines = _distinct_lines(docs, minhash)
        candidates = _with_text(find_candidates(lines, minhash.bands), lines, docs)
        components = Comparison(minhash, verify_pairs, block_texts).components(
            candidates
        )
        return _retained_line_numbers(
            lines, components.join(candidates.select("id", "doc", "line_no"), "id")
        )

    rows = wrap_rows(docs, "n_lines", "removed_lines").join(
        checkpoint_and_clean_up(find_retained_lines), "doc", "left"
    )
    rows = rows.select(
        "row",
        F.inline(
            F.array(_filter_lines(F.col("row.text"), F.coalesce("kept", F.array())))
        ),
    )
    return unwrap_rows(rows, F.col("rest"), "n_lines", "removed_lines")
