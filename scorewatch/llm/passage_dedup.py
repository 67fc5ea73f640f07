"""Substring deduplication by hashing paragraphs, lines or clauses.

Texts are split into units, which are grouped by digest across the corpus. The first occurrence of each is kept.
Later occurrences are removed and reported as offsets into the original text.
"""

import itertools
import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.arrays import merge_spans, text_udf, remove_spans
from scorewatch.llm.frames import (
    document_key,
    checkpoint_to_parquet,
    unwrap_rows,
    wrap_rows,
)

# Each unit includes its closing delimiter and any whitespace after it.
UNIT_DELIMITERS = {
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
    "line": re.compile(r"\n\s*"),
    "clause": re.compile(r"[\n.!?,;:。！？，；](?:\s+|(?<![.!?,;:]))"),
}
# Long clauses are split into units of at most this many words.
CLAUSE_WORDS = 10
_SPACED_WORD = re.compile(r"\s*\S+\s*")
_DIGESTS_SCHEMA = "array<struct<digest binary, whole boolean, start int, end int>>"
_REMOVAL_SCHEMA = (
    "struct<text string, n_removed long, spans array<struct<start long, end long>>>"
)

# (start offset, end offset, normalised words)
Unit = tuple[int, int, list[str]]


def _normalised_words(text: str) -> list[str]:
    return unicodedata.normalize("NFKC", text).casefold().split()


def _split_by_winnowing(clause: str, start: int, words: list[str]) -> list[Unit]:
    """Split a long clause before the word with the minimum hash in each sliding window of ``CLAUSE_WORDS`` words.

    Boundaries depend only on nearby words, so a passage is split the same way wherever it appears. This is
    winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).
    """
    raw_words = _SPACED_WORD.findall(clause)
    if len(raw_words) != len(words):
        # Normalising some characters introduces a space, so realign with the raw words.
        words = [" ".join(_normalised_words(word)) for word in raw_words]
    offsets = list(itertools.accumulate(map(len, raw_words), initial=start))
    hashes = list(map(zlib.crc32, map(str.encode, words)))
    split_points = {
        hashes.index(min(hashes[i : i + CLAUSE_WORDS]), i)
        for i in range(len(words) - CLAUSE_WORDS + 1)
    }
    word_ranges = itertools.pairwise(sorted({0, *split_points, len(words)}))
    return [(offsets[lo], offsets[hi], words[lo:hi]) for lo, hi in word_ranges]


def split_units(text: str, unit_type: str) -> Iterator[Unit]:
    """Split ``text`` into units of the given type, skipping those with no words."""
    ends = (match.end() for match in UNIT_DELIMITERS[unit_type].finditer(text))
    for start, end in itertools.pairwise([0, *ends, len(text)]):
        words = _normalised_words(text[start:end])
        if unit_type == "clause" and len(words) >= CLAUSE_WORDS:
            yield from _split_by_winnowing(text[start:end], start, words)
        elif words:
            yield start, end, words


def _duplicate_spans(
    text: str, retained_offsets: Iterable[int], min_words: int
) -> list[tuple[int, int]]:
    """Return gaps of at least ``min_words`` words between retained units, given their start and end offsets."""
    boundaries = [0, *sorted(retained_offsets), len(text)]
    gaps = zip(boundaries[::2], boundaries[1::2], strict=True)
    return [
        (start, end)
        for start, end in gaps
        if start < end and len(text[start:end].split()) >= min_words
    ]


def dedup_passages(
    docs: DataFrame,
    *,
    unit: str = "clause",
    min_words: int = 30,
    rank: Column | None = None,
) -> DataFrame:
    """Remove units that occurred earlier in the same or another document. No rows are dropped.

    ``unit`` is ``paragraph``, ``line`` or ``clause``. Clause mode compares whole lines and also splits them at
    punctuation, so it detects passages pasted into the middle of a line. Units match if their words are equal after
    NFKC normalisation and case folding. Occurrences are ordered by ``rank``, if given, then by document and offset.

    Duplicate lines and paragraphs are removed regardless of length, so a copied document becomes empty. Other
    duplicate clauses are removed only if adjacent duplicates total at least ``min_words`` words, which preserves
    common phrases in new lines; set it to 1 to remove all duplicates. Clause mode misses at most ``CLAUSE_WORDS``
    words at either end of a duplicate passage, so the default ``min_words`` catches every exact duplicate of 50
    words, regardless of punctuation.

    ``text`` is the deduplicated text. ``spans`` holds the removed ranges as half-open code-point offsets into the
    original text, and ``n_removed`` is their total length. Null or blank text has no units and is left unchanged.
    Rows with the same id and text are treated as one document and get the same result.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_DELIMITERS)}")
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    unit_types = ("line", "clause") if unit == "clause" else (unit,)

    def hash_units(texts: list[str | None]) -> list[list[tuple]]:
        digest = xxhash.xxh3_128_digest
        return [
            [
                (digest(" ".join(words).encode()), unit_type != "clause", start, end)
                for unit_type in unit_types
                for start, end, words in split_units(text or "", unit_type)
            ]
            for text in texts
        ]

    def remove_duplicates(
        texts: list[str | None],
        whole_units: list[list | None],
        clauses: list[list | None],
    ) -> list[tuple]:
        results = []
        for text, whole_unit_offsets, clause_offsets in zip(
            texts, whole_units, clauses, strict=True
        ):
            spans = _duplicate_spans(text or "", whole_unit_offsets or (), 1)
            if unit == "clause":
                spans = merge_spans(
                    spans
                    + _duplicate_spans(text or "", clause_offsets or (), min_words)
                )
            results.append(
                (
                    remove_spans(text, spans) if spans else None,
                    sum(end - start for start, end in spans),
                    spans,
                )
            )
        return results

    def collect_offsets(condition: Column) -> Column:
        return F.concat(
            *(
                F.collect_list(F.when(condition, F.col(col_name)))
                for col_name in ("start", "end")
            )
        )

    # Every unit carries its document key through two shuffles, so keep the key as narrow as possible.
    ids_are_unique = docs.agg(
        F.count("*") == F.count_distinct(F.col("doc_id").cast("long"))
    ).first()[0]
    join_key = F.col("doc.doc_id" if ids_are_unique else "doc").alias("doc")

    digests = text_udf(hash_units, _DIGESTS_SCHEMA, 1 << 20)("text")
    ranked = docs.select(
        (F.lit(0) if rank is None else rank).alias("rank"),
        document_key(),
        digests.alias("units"),
    )
    occurrences = ranked.select("rank", join_key, F.inline("units"))
    first_occurrence = F.min(F.struct("rank", "doc", "start", "end")).alias("first")
    earliest = (
        occurrences.groupBy("digest", "whole")
        .agg(first_occurrence)
        .select("whole", "first.*")
    )
    is_whole = F.col("whole")
    retained_offsets = checkpoint_to_parquet(
        earliest.groupBy("doc").agg(
            collect_offsets(is_whole).alias("wholes"),
            collect_offsets(~is_whole).alias("clauses"),
        )
    )

    rows = (
        wrap_rows(docs, "n_removed", "spans")
        .select(join_key, "row")
        .join(retained_offsets, "doc", "left")
    )
    rows = rows.select(
        "row",
        text_udf(remove_duplicates, _REMOVAL_SCHEMA, 1 << 20)(
            "row.text", "wholes", "clauses"
        ).alias("cut"),
    )
    return unwrap_rows(
        rows, F.coalesce("cut.text", "row.text"), "cut.n_removed", "cut.spans"
    )
