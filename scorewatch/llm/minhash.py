"""Shingling, MinHash signatures and exact Jaccard similarity for batches of texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import xxhash
from pyspark.sql import Column

from scorewatch.llm.arrays import GOLDEN_RATIO_64, mix64, find_runs, text_udf

# Sized so that a batch's 32-bit hashes and one permutation of them fit in a CPU core's cache.
_SIGNATURE_BATCH_BYTES = 96 << 10
# Python workers retain the memory of finished tasks for a while, so keep the per-task signature cache small.
_MAX_CACHED_TEXTS = 8000
# Number of 64-bit words per batch when comparing bitsets.
_COMPARISON_BATCH_WORDS = 1 << 18


def normalise_text(text: str | None) -> str:
    """Lowercase and trim the text, collapsing whitespace to single spaces."""
    lowered = (text or "").lower()
    # Fast path: space is the only printable whitespace character, so most lines need no splitting.
    return (
        lowered.strip()
        if lowered.isprintable() and "  " not in lowered
        else " ".join(lowered.split())
    )


@dataclass(frozen=True)
class Shingles:
    """Concatenated shingle hashes for a batch of texts, with the shingle count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    def signatures(self, size: int) -> np.ndarray:
        """Return one row per text: its minimum hash under each of ``size`` permutations of the odd 32-bit integers."""
        values = self.hashes.astype(np.uint32) | np.uint32(1)
        starts = self.counts.cumsum() - self.counts
        multipliers = mix64(mix64(np.arange(1, size + 1))).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.empty((size, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, min_hashes, strict=True):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        return np.ascontiguousarray(min_hashes.T)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of the given text pairs, using bitsets over the shared shingles."""
        # Pack the text index into the hash's low bits so that a single sort orders by (hash, text).
        index_mask = np.uint64((1 << len(self.counts).bit_length()) - 1)
        postings = np.sort(
            self.hashes & ~index_mask
            | np.arange(len(self.counts), dtype=np.uint64).repeat(self.counts)
        )
        postings = postings[find_runs(postings)[0]]
        text_indices, (_, doc_freqs) = (postings & index_mask).view(
            np.int64
        ), find_runs(postings & ~index_mask)
        sizes = np.bincount(text_indices)
        shared_freqs = doc_freqs[doc_freqs > 1]

        bit_indices = np.arange(len(shared_freqs), dtype=np.uint64).repeat(shared_freqs)
        bitsets = np.zeros((len(sizes), len(shared_freqs) // 64 + 1), np.uint64)
        word_indices = text_indices[(doc_freqs > 1).repeat(doc_freqs)] * bitsets.shape[
            1
        ] + (bit_indices >> 6).astype(np.int64)
        np.add.at(bitsets.reshape(-1), word_indices, np.uint64(1) << (bit_indices & 63))

        intersections = np.empty(len(left), np.int64)
        batch_size = _COMPARISON_BATCH_WORDS // bitsets.shape[1] + 1
        for start in range(0, len(left), batch_size):
            chunk = slice(start, start + batch_size)
            intersections[chunk] = np.bitwise_count(
                bitsets[left[chunk]] & bitsets[right[chunk]]
            ).sum(axis=1)
        return intersections / (sizes[left] + sizes[right] - intersections)


@dataclass(frozen=True)
class MinHash:
    """Shingling and LSH banding configuration. A text shorter than ``width`` is a single shingle."""

    unit: Literal["word", "character"]
    width: int
    bands: int
    rows: int

    @classmethod
    def reaching(
        cls, unit: str, width: int, threshold: float, recall: float, size: int
    ) -> "MinHash":
        """Return the most selective banding of ``size`` hashes that achieves ``recall`` for pairs at ``threshold``."""
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and shingles at least 1 wide"
            )
        for rows in range(size, 0, -1):
            if 1 - (1 - threshold**rows) ** (size // rows) >= recall:
                return cls(unit, width, size // rows, rows)
        raise ValueError(
            f"no banding of {size} values has a recall of {recall} at {threshold}"
        )

    def shingles(self, texts: Sequence[str], dtype: type = np.uint64) -> Shingles:
        """Hash the shingles of normalised texts to unsigned integers of the given ``dtype``."""
        if self.unit == "word":
            tokenised = (text.encode().split() for text in texts)
            padded = [
                [
                    *map(xxhash.xxh3_64_intdigest, words),
                    *[0] * (self.width - len(words)),
                ]
                for words in tokenised
            ]
            symbols = np.concatenate([np.array(seq, np.uint64) for seq in padded])
        else:
            padded = [text.ljust(self.width, "\n") for text in texts]
            symbols = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        symbols = symbols.astype(dtype, copy=False)
        lengths = np.array([len(seq) for seq in padded])
        hashes = np.zeros(len(symbols) - self.width + 1, dtype)
        for offset in range(self.width):
            hashes += symbols[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64.astype(dtype)
        hashes ^= hashes >> dtype(4 * hashes.itemsize)

        within_text = np.ones(len(hashes), bool)
        within_text[lengths.cumsum()[:-1, None] - np.arange(1, self.width)] = False
        return Shingles(hashes[within_text], lengths - self.width + 1)

    def band_keys(self, shingles: Shingles) -> np.ndarray:
        """Return one row per text with a 64-bit key per band. Bands are seeded separately so their keys differ."""
        values = shingles.signatures(self.bands * self.rows).reshape(
            -1, self.bands, self.rows
        )
        keys = mix64(np.arange(1, self.bands + 1))
        for row in range(self.rows):
            keys = mix64(keys + values[:, :, row])
        return keys

    def sign(self, text: Column | str) -> Column:
        """Return a struct of the normalised text's 128-bit ``digest`` and packed band ``keys``, or null if blank."""
        # Cache band keys by digest, since common texts recur within a task.
        cache: dict[bytes, bytes] = {}

        def compute_signatures(
            texts: list[str | None],
        ) -> list[tuple[bytes, bytes] | None]:
            if len(cache) > _MAX_CACHED_TEXTS:
                cache.clear()
            texts = [normalise_text(value) for value in texts]
            digests = [xxhash.xxh3_128_digest(value.encode()) for value in texts]
            if uncached := {
                digest: value
                for digest, value in zip(digests, texts, strict=True)
                if digest not in cache
            }:
                keys = self.band_keys(self.shingles(list(uncached.values()), np.uint32))
                cache.update(zip(uncached, map(np.ndarray.tobytes, keys), strict=True))
            return [
                (digest, cache[digest]) if value else None
                for digest, value in zip(digests, texts, strict=True)
            ]

        return text_udf(
            compute_signatures,
            "struct<digest binary, keys binary>",
            _SIGNATURE_BATCH_BYTES,
        )(text)
