"""Suffix array construction by two-stage sorting (Itoh and Tanaka, SPIRE 1999; Ko and Aluru, CPM 2003).

A suffix is *S-type* if it sorts before the suffix that starts one byte later, and *L-type* otherwise. Only S-type
suffixes are sorted directly. The L-type order is induced from them in one scan over the first-byte buckets.
"""

import numpy as np

from scorewatch.llm.arrays import find_runs


def eight_byte_prefixes(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position, including one past the end, as zero-padded big-endian integers."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,)).astype(np.uint64)


def _is_s_type(data: np.ndarray) -> np.ndarray:
    starts, lengths = find_runs(data)
    return np.append(data[starts[:-1]] < data[starts[1:]], False).repeat(lengths)


class _Ranking:
    """A ranking refined by successive sort keys. Tied items share the rank of their group's first position."""

    def __init__(self, size: int):
        # The extra rank is an end-of-input sentinel, which sorts first.
        self.rank = np.append(np.zeros(size, np.int64), -1)

    def refine(
        self, items: np.ndarray, keys: np.ndarray, order: np.ndarray
    ) -> np.ndarray:
        """Split complete tie groups, given their ``order`` by rank and key, and return the items still tied."""
        items = items[order]
        old_ranks = self.rank[items]
        (old_starts, old_sizes), (starts, sizes) = find_runs(old_ranks), find_runs(
            old_ranks, keys[order]
        )
        self.rank[items] = (
            old_ranks + starts.repeat(sizes) - old_starts.repeat(old_sizes)
        )
        return items[(sizes > 1).repeat(sizes)]


def _sort_s_type_suffixes(data: np.ndarray, s_type_mask: np.ndarray) -> np.ndarray:
    """Sort S-type suffixes by their substring up to the next S-type position, then by prefix doubling on the ranks."""
    positions = np.flatnonzero(s_type_mask)
    count = len(positions)
    # A symbol encodes a byte and its suffix type, since L sorts before S; 0 marks the end. Six fit in a key.
    symbols = np.append(
        2 * data.astype(np.int64) + s_type_mask + 1, np.zeros(6, np.int64)
    )
    substring_lengths = np.diff(positions, append=len(data)) + 1

    ranking, depth = _Ranking(count), 0
    tied, deferred = np.arange(count), []
    while len(tied):
        offsets = np.minimum(positions[tied] + depth, len(data))
        keys = sum(symbols[offsets + step] << (50 - 10 * step) for step in range(6))
        tied = ranking.refine(
            tied,
            keys,
            np.lexsort((keys, ranking.rank[tied])) if depth else keys.argsort(),
        )
        depth += 6
        deferred.append(tied[substring_lengths[tied] <= depth])
        tied = tied[substring_lengths[tied] > depth]

    tied, step = np.concatenate([tied, *deferred]), 1
    while len(tied):
        keys = (
            ranking.rank[tied] * (count + 1)
            + ranking.rank[np.minimum(tied + step, count)]
        )
        tied, step = ranking.refine(tied, keys, keys.argsort(kind="stable")), 2 * step

    sorted_positions = np.empty(count, np.int64)
    sorted_positions[ranking.rank[:-1]] = positions
    return sorted_positions


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``data``, in lexicographic suffix order."""
    if not len(data):
        return np.empty(0, np.int64)
    s_type_mask = _is_s_type(data)
    sorted_s_type = _sort_s_type_suffixes(data, s_type_mask)
    s_type_buckets = np.split(
        sorted_s_type, np.bincount(data[s_type_mask], minlength=256).cumsum()
    )
    # The byte preceding each suffix, or -1 for the first.
    prev_bytes = np.append(-1, data[:-1]).astype(np.int16)

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([len(data) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(data)):
        # L-type suffixes come first in a bucket. Each enqueues its predecessor if it starts with the same byte.
        l_type_batches = [np.concatenate([np.empty(0, np.int64), *induced[byte]])]
        while len(l_type_batches[-1]):
            l_type_batches.append(
                l_type_batches[-1][prev_bytes[l_type_batches[-1]] == byte] - 1
            )
        bucket = np.concatenate([*l_type_batches, s_type_buckets[byte]])
        buckets.append(bucket)

        predecessors = bucket[prev_bytes[bucket] > byte] - 1
        predecessors = predecessors[data[predecessors].argsort(kind="stable")]
        for group in np.split(predecessors, find_runs(data[predecessors])[0])[1:]:
            induced[data[group[0]]].append(group)
    return np.concatenate(buckets)


def lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous one in ``suffixes``; 0 for the first.

    If two adjacent suffixes are preceded by the same byte, their LCP is one less than that of the suffixes starting
    one byte earlier. Only the other, irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    size, positions = len(data), np.arange(len(data))
    prev_suffix = np.empty(size, np.int64)
    prev_suffix[suffixes] = np.append(size, suffixes)[:-1]
    prev_bytes = np.concatenate([[-1], data[:-1], [-2]]).astype(np.int16)
    prefixes = eight_byte_prefixes(data)
    match_end = np.zeros(size, np.int64)
    byte_thresholds = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)

    pending = np.flatnonzero(prev_bytes[:size] != prev_bytes[prev_suffix])
    depth = 0
    while len(pending):
        offsets = pending + depth
        prev_offsets = prev_suffix[pending] + depth
        n_matched = 8 - byte_thresholds.searchsorted(
            prefixes[offsets] ^ prefixes[prev_offsets], "right"
        )
        n_matched = np.minimum(n_matched, size - np.maximum(offsets, prev_offsets))
        match_end[pending] = offsets + n_matched
        pending = pending[n_matched == 8]
        depth = depth + 8
    return (np.maximum.accumulate(match_end) - positions)[suffixes]
