"""Self-join on the Jaccard similarity of word n-grams, with Bayesian candidate pruning.

LSH banding generates candidate pairs. Their MinHash values are compared incrementally, and a pair is pruned as soon
as it is unlikely to reach the threshold. The remaining pairs are verified exactly. Pruning follows
BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.frames import (
    document_key,
    checkpoint_to_parquet,
    checkpoint_with_ids,
    checkpoint_and_clean_up,
    wrap_rows,
)
from scorewatch.llm.minhash import MinHash, Shingles
from scorewatch.llm.neighbourhoods import (
    BLOCK_TEXTS,
    Comparison,
    find_candidates,
    checkpoint_candidates,
)

SIGNATURE_SIZE = 160
VALUES_PER_STEP = 32


def posterior_above_threshold(threshold: float, matches: int, compared: int) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``, under a uniform prior.

    The posterior is a beta distribution with integer parameters, so its tail is a binomial sum.
    """
    trials = compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


class BayesianVerifier:
    """Prunes candidate pairs whose posterior drops below ``tolerance`` and verifies the rest exactly."""

    def __init__(self, threshold: float, tolerance: float):
        self.threshold = threshold
        self.matches_needed = {
            compared: sum(
                posterior_above_threshold(threshold, matches, compared) < tolerance
                for matches in range(compared)
            )
            for compared in range(VALUES_PER_STEP, SIGNATURE_SIZE + 1, VALUES_PER_STEP)
        }

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs that pass every pruning step."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for compared, min_matches in self.matches_needed.items():
            values = signatures[:, compared - VALUES_PER_STEP : compared]
            matches += (values[left[active]] == values[right[active]]).sum(axis=1)
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return active

    def __call__(
        self, shingles: Shingles, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        active = self.survivors(shingles.signatures(SIGNATURE_SIZE), left, right)
        is_match = np.zeros(len(left), bool)
        if len(active):
            is_match[active] = (
                shingles.jaccard(left[active], right[active]) >= self.threshold
            )
        return is_match


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are lowercased and split on whitespace, and a text with fewer than ``width`` words is a single shingle.
    There are no false positives. ``tolerance`` bounds the probability that banding misses a pair exactly at the
    threshold, and is also the posterior cutoff for pruning. A *class* is a connected component of the link graph.

    Documents with identical normalised text, including duplicate rows, are compared once and count as linked to
    each other. Null and blank texts are never linked.
    """

    width: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-5
    block_texts: int = BLOCK_TEXTS

    def _prepare(
        self, docs: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame, Comparison]:
        """Return the signatures, the distinct texts with their first document, the candidates and a ``Comparison``."""
        minhash = MinHash.reaching(
            "word", self.width, self.threshold, 1 - self.tolerance, SIGNATURE_SIZE
        )
        keyed_docs = docs.select(document_key(), "text")
        signatures = checkpoint_to_parquet(
            keyed_docs.select("doc", minhash.sign("text").alias("signed")).select(
                "doc", "signed.*"
            )
        )
        by_digest = signatures.filter(F.col("digest").isNotNull()).groupBy("digest")
        texts = by_digest.agg(
            F.min(F.struct("doc", "keys")).alias("first"), F.count("*").alias("weight")
        )
        texts = checkpoint_with_ids(texts.select("digest", "first.*", "weight"))
        candidate_docs = find_candidates(texts, minhash.bands).join(
            texts.select("id", "doc", "weight"), "id"
        )
        candidates = checkpoint_candidates(
            candidate_docs.join(keyed_docs, "doc").drop("doc")
        )
        verifier = BayesianVerifier(self.threshold, self.tolerance)
        return (
            signatures,
            texts,
            candidates,
            Comparison(minhash, verifier, self.block_texts),
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (first doc_id in its class) and ``n_links`` to other rows."""
        return checkpoint_and_clean_up(lambda: self._classes(docs))

    def _classes(self, docs: DataFrame) -> DataFrame:
        signatures, texts, candidates, comparison = self._prepare(docs)
        linked_texts = checkpoint_to_parquet(
            comparison.all_links(candidates).join(texts.select("id", "doc"), "id")
        )
        first_docs = checkpoint_to_parquet(
            linked_texts.groupBy("component").agg(F.min("doc").alias("first"))
        )
        text_classes = texts.join(
            linked_texts.drop("doc").join(first_docs, "component"), "id", "left"
        ).select(
            "digest",
            F.coalesce("first", "doc").alias("first"),
            (F.col("weight") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
        non_blank = signatures.join(checkpoint_to_parquet(text_classes), "digest")
        blank = signatures.filter(F.col("digest").isNull()).withColumns(
            {"first": F.col("doc"), "n_links": F.lit(0)}
        )
        return non_blank.unionByName(blank).select(
            "doc.doc_id", F.col("first.doc_id").alias("class_id"), "n_links"
        )

    def keep_first_of_each_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the first document of each class, with all its columns. Null and blank texts are all kept."""
        retained_keys = checkpoint_and_clean_up(lambda: self._staying(docs))
        rows = wrap_rows(docs).join(retained_keys, "doc")
        if retained_keys.filter("repeated").count():
            rows = rows.filter("NOT repeated").unionByName(
                rows.filter("repeated").dropDuplicates(["doc"])
            )
        return rows.select("row.*")

    def _staying(self, docs: DataFrame) -> DataFrame:
        signatures, texts, candidates, comparison = self._prepare(docs)
        clustered = texts.join(comparison.components(candidates), "id", "left")
        first_docs = (
            clustered.groupBy(F.coalesce("component", "id"))
            .agg(F.min("doc").alias("doc"))
            .select("doc")
        )
        row_counts = signatures.groupBy("doc").agg(
            F.count("digest").alias("worded_rows")
        )
        retained_keys = row_counts.join(
            first_docs.withColumn("first", F.lit(True)), "doc", "left"
        ).filter("first OR worded_rows = 0")
        return retained_keys.select("doc", (F.col("worded_rows") > 1).alias("repeated"))
