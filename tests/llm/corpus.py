"""Synthetic corpora and reference implementations shared by several tests."""

import random
from collections.abc import Iterable

from scorewatch.session import create_local_df

SCHEMA = "doc_id long, text string"
# Null, empty and whitespace-only texts, a null ID, and a duplicate ID with different texts.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t\n"),
    (None, "a text without an id"),
    (904, "one of two texts"),
    (904, "naïve 東京 😀 the other"),
    (-(2**63), "x"),
]


def make_df(spark, rows, schema=SCHEMA):
    return create_local_df(spark, rows, schema).coalesce(3)


def prose(seed, num_words: int) -> str:
    """Generate ``num_words`` random words. Different seeds produce different texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng.random(), 1)
    return " ".join(words)


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)


def expected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
