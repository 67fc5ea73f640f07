"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share,
normalised to 1 for identical texts. One-versus-rest kernel ridge regression is solved in the span of a small set
of landmark texts (the Nystroem approximation). The n-grams are hashed into a fixed number of buckets, so a batch
of texts is a binary matrix and its kernel values are computed with a single matrix product.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.arrays import text_udf
from scorewatch.llm.frames import checkpoint_to_parquet, unwrap_rows, wrap_rows
from scorewatch.session import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_CHARACTERS_PER_BATCH = 1 << 16
_TEXTS_PER_BATCH = 32
_TEXTS_PER_TASK = 500
# 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes a lowercased text's character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 16

    def presence(self, text: str) -> np.ndarray:
        """Return a boolean vector marking the buckets that the text's n-grams hash to.

        The text is padded with spaces so that its first and last words also get word-boundary n-grams.
        """
        padded = f" {text.lower()} "
        present = np.zeros(1 << self.bits, bool)
        for start in range(0, len(padded), _CHARACTERS_PER_BATCH):
            chunk = padded[start : start + _CHARACTERS_PER_BATCH + self.longest - 1]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            ngram_hashes = [code_points * _HASH_MULTIPLIER]
            for offset in range(1, self.longest):
                ngram_hashes.append(
                    (ngram_hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER
                )
            present[
                (np.concatenate(ngram_hashes) >> np.uint32(32 - self.bits)).astype(
                    np.intp
                )
            ] = True
        return present

    def products(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by a matrix with one row per bucket."""
        results = [np.empty((0, matrix.shape[1]))]
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            present = np.array(
                [
                    self.presence(text)
                    for text in texts[start : start + _TEXTS_PER_BATCH]
                ]
            )
            norms = np.sqrt([np.count_nonzero(row) for row in present])
            results.append(present.astype(np.float32) @ matrix / norms[:, None])
        return np.concatenate(results)

    def columns(self, packed: np.ndarray) -> np.ndarray:
        """Unpack bit-packed presence vectors into a matrix with one L2-normalised column per vector."""
        present = np.unpackbits(packed, axis=1).astype(np.float32)
        present /= np.sqrt(present.sum(axis=1, keepdims=True))
        return present.T


def _balanced_sample(
    labelled: DataFrame, per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and up to ``per_language`` distinct texts of each, with ``label`` and a random ``rank``."""
    valid_df = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_df = valid_df.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("hash")
    )
    counts = sorted(
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("hash"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = [
        (lang, label, 1.25 * per_language / count)
        for label, (lang, count) in enumerate(counts)
    ]
    fractions = create_local_df(
        labelled.sparkSession, fractions, "lang string, label int, share double"
    )
    sampled_df = valid_df.join(F.broadcast(fractions), "lang").filter(
        F.pmod("hash", F.lit(1 << 40)) < F.col("share") * (1 << 40)
    )
    distinct_df = checkpoint_to_parquet(
        sampled_df.select("label", "hash", "text").distinct()
    )

    # Sampling leaves only slightly more than per_language hashes per language, so collect_set stays small.
    smallest_hashes = F.slice(
        F.sort_array(F.collect_set("hash")), 1, per_language
    ).alias("firsts")
    ranks = (
        distinct_df.groupBy("label")
        .agg(smallest_hashes)
        .select("label", F.posexplode("firsts").alias("rank", "hash"))
    )
    return [lang for lang, _ in counts], checkpoint_to_parquet(
        distinct_df.join(F.broadcast(ranks), ["label", "hash"])
    )


def _select_landmarks(sample: DataFrame, hasher: NgramHasher, count: int) -> np.ndarray:
    """Select up to ``count`` texts round-robin across languages and return their bit-packed presence vectors."""

    def pack_presence(texts: list[str]) -> list[bytes]:
        return [np.packbits(hasher.presence(text)).tobytes() for text in texts]

    landmarks_df = (
        sample.orderBy("rank", "label")
        .limit(count)
        .select(text_udf(pack_presence, "binary")("text"))
    )
    vectors = sorted(bytes(row[0]) for row in landmarks_df.collect())
    return np.frombuffer(b"".join(vectors), np.uint8).reshape(len(vectors), -1)


def _normal_equations(
    sample: DataFrame, hasher: NgramHasher, landmarks: np.ndarray, n_languages: int
) -> np.ndarray:
    """Compute ``K' [K Y]``, where ``K`` is the sample-by-landmark kernel matrix and ``Y`` the one-hot labels."""
    landmarks_bc = sample.sparkSession.sparkContext.broadcast(landmarks)

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = hasher.columns(landmarks_bc.value)
        total = np.zeros((basis.shape[1], basis.shape[1] + n_languages))
        for batch in batches:
            kernel = hasher.products(batch["text"].to_pylist(), basis)
            total += kernel.T @ np.hstack(
                [kernel, np.eye(n_languages)[batch["label"].to_numpy()]]
            )
        yield pa.record_batch({"total": [total.tobytes()]})

    partitioned_df = sample.select("label", "text").repartition(
        -(-sample.count() // _TEXTS_PER_TASK)
    )
    partial_sums = partitioned_df.mapInArrow(
        compute_partial_sum, "total binary"
    ).collect()
    return sum(np.frombuffer(row.total) for row in partial_sums).reshape(
        len(landmarks), -1
    )


@dataclass(frozen=True)
class LanguageModel:
    """Kernel ridge regression language classifier.

    ``weights`` has one column per language: the landmark vectors multiplied by their regression coefficients.
    """

    languages: list[str]
    spectrum: NgramHasher
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        per_language: int = 1500,
        landmarks: int = 192,
        ridge: float = 0.01,
        spectrum: NgramHasher = NgramHasher(),
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns, using at most ``per_language`` distinct texts per language.

        ``landmarks`` is raised to the number of languages if necessary. Rows with a null language or no letters
        are ignored; if no rows remain, the model has no languages.
        """
        languages, sample = _balanced_sample(labelled, per_language)
        if not languages:
            return cls([], spectrum, np.zeros((1 << spectrum.bits, 0), np.float32))
        packed = _select_landmarks(sample, spectrum, max(landmarks, len(languages)))
        gram, moments = np.hsplit(
            _normal_equations(sample, spectrum, packed, len(languages)), [len(packed)]
        )
        basis = spectrum.columns(packed)
        coefficients = np.linalg.lstsq(
            gram + ridge * (basis.T @ basis), moments, rcond=1e-9
        )[0]
        return cls(languages, spectrum, basis @ coefficients.astype(np.float32))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's regression output clipped to [0, 1].

        Predictions depend only on ``text``. Texts that are null or have no letters get ``und`` with score 0, as do
        all texts if the model has no languages. Ties go to the language that sorts first.
        """
        languages, hasher = self.languages, self.spectrum
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)

        def classify_texts(texts: list[str | None]) -> list[tuple[str, float]]:
            results = [(UNDETERMINED, 0.0)] * len(texts)
            valid_indices = [
                i
                for i, text in enumerate(texts)
                if languages and any(map(str.isalpha, text or ""))
            ]
            score_matrix = hasher.products(
                [texts[i] for i in valid_indices], weights_bc.value
            )
            for i, scores in zip(valid_indices, score_matrix.tolist(), strict=True):
                results[i] = languages[scores.index(max(scores))], min(
                    max(*scores, 0.0), 1.0
                )
            return results

        prediction = text_udf(
            classify_texts, "struct<lang_pred string, score double>", 1 << 20
        )("row.text")
        rows = wrap_rows(docs, "lang_pred", "score").select(
            "row", prediction.alias("guess")
        )
        return unwrap_rows(rows, F.col("row.text"), "guess.lang_pred", "guess.score")
