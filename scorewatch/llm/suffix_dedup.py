"""Exact substring deduplication using suffix arrays over content-defined shards.

A *window* is a substring of the minimum repeat length. Its *anchor* (a minimizer) is the minimum hash of its
fixed-length substrings, so identical windows have the same anchor regardless of position. Consecutive windows with
the same anchor form a *segment*. Segments are grouped by anchor, and a suffix array and LCP array identify the
duplicate windows in each group. Duplicates never span groups, so the result matches a single suffix array over the
whole corpus. Segments with a unique anchor are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.arrays import (
    merge_spans,
    mix64,
    concat_ranges,
    find_runs,
    text_udf,
    rebatch_by_group,
    remove_spans,
)
from scorewatch.llm.frames import (
    document_key,
    let,
    checkpoint_to_parquet,
    checkpoint_with_ids,
    checkpoint_and_clean_up,
)
from scorewatch.llm.repeats import repeated_keys
from scorewatch.llm.suffix_array import lcp_array, eight_byte_prefixes, suffix_array

GROUP_BYTES = 1 << 20
_ARRAY_BYTES = 1 << 17
# Long texts are split into chunks of at most this many windows.
_PART_WINDOWS = 1 << 17
# This byte never appears in valid UTF-8.
_SEPARATOR = b"\xff"
_REMOVAL_SCHEMA = "struct<spans array<struct<start long, end long>>, kept binary>"


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def segment_texts(
    texts: list[bytes], length: int, anchor_length: int
) -> list[tuple[bytes, bytes]]:
    """Return the packed segment anchors and tags for each text. A tag is ``start << 32 | size``.

    A segment that contains its anchor twice may have internal duplicates, so it is emitted twice.
    """
    data = np.frombuffer(b"".join(texts) + _SEPARATOR * length, np.uint8)
    hashes = mix64(
        _widen_windows(
            eight_byte_prefixes(data)[:-8],
            8,
            anchor_length,
            lambda head, tail: mix64(head) * np.uint64(3) + tail,
        )
    )
    windows_per_anchor = length - anchor_length + 1
    min_hashes = _widen_windows(hashes, 1, windows_per_anchor, np.minimum)

    text_sizes = np.array([len(text) for text in texts])
    window_counts = np.maximum(text_sizes - length + 1, 0)
    text_idx = np.arange(len(texts)).repeat(window_counts)
    offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
    positions = offsets + (text_sizes.cumsum() - text_sizes).repeat(window_counts)
    anchors = min_hashes[positions]
    run_starts, run_lengths = find_runs(text_idx, anchors)
    has_repeated_anchor = np.zeros(len(run_starts), bool)
    repeated_anchor_idx = np.flatnonzero(
        (hashes[positions[:-1]] == anchors[:-1]) & (anchors[:-1] == anchors[1:])
    )
    has_repeated_anchor[run_starts.searchsorted(repeated_anchor_idx, "right") - 1] = (
        True
    )

    # Only periodic text has the same anchor for more than one window length. Split those runs to bound segment size.
    segments_per_run = -(-run_lengths // length)
    run_idx = np.arange(len(run_starts)).repeat(segments_per_run)
    starts = (
        run_starts[run_idx]
        + concat_ranges(np.zeros_like(segments_per_run), segments_per_run) * length
    )
    sizes = (
        np.minimum((run_starts + run_lengths)[run_idx] - starts, length) + length - 1
    )
    starts = starts.repeat(1 + has_repeated_anchor[run_idx])
    sizes = sizes.repeat(1 + has_repeated_anchor[run_idx])

    boundaries = text_idx[starts].searchsorted(np.arange(1, len(texts)))
    keys = np.split(anchors[starts], boundaries)
    tags = np.split(offsets[starts] << 32 | sizes, boundaries)
    return [
        (text_keys.tobytes(), text_tags.tobytes())
        for text_keys, text_tags in zip(keys, tags, strict=True)
    ]


def _find_segment_repeats(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find the spans covered by duplicate windows in distinct segments, each of which occurs ``copies`` times."""
    data = np.frombuffer(
        _SEPARATOR.join([*segments["data"].to_pylist(), b""]), np.uint8
    )
    sizes = pc.binary_length(segments["data"]).to_numpy().astype(np.int64) + 1
    segment_idx = np.arange(len(sizes)).repeat(sizes)
    offsets = concat_ranges(np.zeros_like(sizes), sizes)

    suffixes = suffix_array(data)
    interval_ids = np.cumsum(lcp_array(data, suffixes) < length)
    occurrences = np.bincount(
        interval_ids, segments["copies"].to_numpy()[segment_idx[suffixes]]
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = occurrences[interval_ids] > 1
    is_duplicate &= offsets + length < sizes[segment_idx]

    run_starts, run_lengths = find_runs(is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    columns = [
        segments["segment"].take(segment_idx[run_starts]),
        offsets[run_starts],
        offsets[run_starts] + run_lengths + length - 1,
    ]
    return pa.record_batch(columns, ["segment", "start", "end"])


def _shared_segments(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return (owner, offset, anchor, data) for segments with a repeated anchor, plus ``segment``, a hash of ``data``."""

    def compute_anchors(values: list[bytes]) -> list[tuple[bytes, bytes]]:
        return segment_texts(values, length, anchor_length)

    anchors = text_udf(compute_anchors, "struct<keys binary, tags binary>")(
        "data"
    ).alias("anchors")
    anchors_df = checkpoint_with_ids(
        texts.select("owner", anchors).select("owner", "anchors.*")
    )
    repeated_df = repeated_keys(anchors_df.select("id", "keys", "tags"))
    candidates_df = repeated_df.groupBy("id").agg(
        F.collect_set(F.struct("tag", "key")).alias("wanted")
    )
    candidates_df = checkpoint_to_parquet(
        candidates_df.join(anchors_df.select("id", "owner"), "id").dropDuplicates(
            ["owner"]
        )
    )

    def extract_segments(data: Column) -> Column:
        def extract_segment(candidate: Column) -> Column:
            offset = F.shiftright(candidate["tag"], 32)
            size = candidate["tag"].bitwiseAND(0xFFFFFFFF)
            segment_data = data.substr((offset + 1).cast("int"), size.cast("int"))
            return F.struct(
                offset.alias("offset"),
                candidate["key"].alias("anchor"),
                segment_data.alias("data"),
            )

        return F.transform(F.sort_array("wanted"), extract_segment)

    segments_df = texts.join(candidates_df, "owner").select(
        "owner", F.inline(let(F.col("data"), extract_segments))
    )
    return checkpoint_to_parquet(
        segments_df.withColumn("segment", F.unhex(F.sha2("data", 256)).substr(1, 16))
    )


def _repeated_spans(
    texts: DataFrame, length: int, anchor_length: int, group_bytes: int
) -> DataFrame:
    """Return (owner, start, end) spans that together cover the duplicate windows in ``texts`` (owner, data)."""

    def search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_segment_repeats(batch, length)
            for batch in rebatch_by_group(batches, ["anchor"], "data", _ARRAY_BYTES)
        )

    segments_df = _shared_segments(texts, length, anchor_length)
    distinct_df = checkpoint_to_parquet(
        segments_df.groupBy("anchor", "segment", "data").agg(
            F.count("*").alias("copies")
        )
    )
    sizes_df = distinct_df.groupBy("anchor").agg(F.sum(F.length("data")).alias("bytes"))
    hot_keys_df = checkpoint_to_parquet(
        sizes_df.filter(
            (F.col("bytes") > group_bytes) & F.lit(anchor_length < length)
        ).select("anchor")
    )

    non_skewed_df = (
        distinct_df.join(hot_keys_df, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    spans_df = checkpoint_to_parquet(
        non_skewed_df.mapInArrow(search_groups, "segment binary, start long, end long")
    )
    if hot_keys_df.count():
        # Common phrases cause skew: many distinct segments share an anchor. Split them using full-window anchors.
        skewed_df = distinct_df.join(hot_keys_df, "anchor", "left_semi")
        capped_copies = F.explode(
            F.array_repeat("data", F.least("copies", F.lit(2)).cast("int"))
        )
        skewed_df = checkpoint_to_parquet(
            skewed_df.select(
                F.col("segment").alias("owner"), capped_copies.alias("data")
            )
        )
        spans_df = spans_df.union(
            checkpoint_to_parquet(
                _repeated_spans(skewed_df, length, length, group_bytes)
            )
        )

    joined_df = segments_df.select("owner", "offset", "segment").join(
        spans_df, "segment"
    )
    return joined_df.select(
        "owner",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )


def _split_with_overlap(texts: DataFrame, length: int) -> DataFrame:
    """Split ``texts`` (doc, data) into overlapping chunks keyed by (doc, base). Each window is in exactly one chunk."""
    chunk_offsets = F.explode(
        F.sequence(F.lit(0), F.length("data") - length, F.lit(_PART_WINDOWS))
    ).alias("base")
    chunk = (
        F.col("data")
        .substr(F.col("base") + 1, F.lit(_PART_WINDOWS + length - 1))
        .alias("data")
    )
    eligible_df = texts.filter(F.length("data") >= length)
    return eligible_df.select("*", chunk_offsets).select(
        F.struct("doc", "base").alias("owner"), chunk
    )


def remove_repeats(
    docs: DataFrame, *, length: int = 400, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. A match never crosses a document boundary, but its occurrences may overlap
    or be in the same document, and all of them are removed. Returns one row per input row with ``doc_id``,
    ``n_bytes``, ``spans`` (the maximal removed ranges, as half-open byte offsets) and ``kept`` (the remaining bytes,
    which may contain partial characters). ``group_bytes`` is an approximate limit on each suffix array's input size.

    Null text is treated as empty. Duplicate rows are treated like any other duplicate text.
    """
    if length < 8:
        raise ValueError("length must be at least 8")

    def merge_and_remove_spans(
        texts: list[bytes], raw_spans: list[list | None]
    ) -> list[tuple]:
        merged_spans = [merge_spans(spans or ()) for spans in raw_spans]
        return [
            (spans, remove_spans(text, spans) if spans else None)
            for text, spans in zip(texts, merged_spans, strict=True)
        ]

    texts = docs.select(
        document_key(), F.coalesce("text", F.lit("")).cast("binary").alias("data")
    )

    def find_spans() -> DataFrame:
        chunk_spans_df = _repeated_spans(
            _split_with_overlap(texts, length), length, max(8, length // 3), group_bytes
        )
        doc_span = F.array(
            *(F.col("owner.base") + F.col(bound) for bound in ("start", "end"))
        )
        return chunk_spans_df.groupBy("owner.doc").agg(
            F.collect_set(doc_span).alias("found")
        )

    spans_df = checkpoint_and_clean_up(find_spans)
    matched_data = F.when(F.col("found").isNotNull(), F.col("data"))
    result_df = texts.join(spans_df, "doc", "left").withColumn(
        "cut",
        text_udf(merge_and_remove_spans, _REMOVAL_SCHEMA, 1 << 20)(
            matched_data, "found"
        ),
    )
    n_bytes = F.length("data").cast("long").alias("n_bytes")
    return result_df.select(
        "doc.doc_id", n_bytes, "cut.spans", F.coalesce("cut.kept", "data").alias("kept")
    )
