"""Main-text extraction from web pages, using a conditional random field (CRF) over the DOM tree.

Each node is labelled *frame* (an ancestor of the article), *article*, *content* (inside the article) or *boilerplate*.
The label depends on the node's features and its parent's state, so a short line inside the article is kept while a
long reader comment is dropped. A text node is kept if its marginal probability of being boilerplate is below 0.5.
"""

import warnings
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.arrays import text_udf
from scorewatch.llm.frames import checkpoint_to_parquet
from scorewatch.llm.html_tree import FEATURES, Node, features, parse
from scorewatch.llm.tree_crf import Forest, TreeCrf

FRAME, ARTICLE, CONTENT, BOILERPLATE = range(4)
TRAINING_PAGES = 300
TRAINING_NODES = 600_000
_IMPOSSIBLE_WEIGHT = -1e6
_FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}

# Prior mean weights for (frame, article, content) relative to boilerplate. They encode HTML element semantics and
# that prose is long with low link density. The prior determines how markup unseen in training is classified.
_PRIOR_FEATURE_WEIGHTS = {
    "kind:page": (0, -4, _IMPOSSIBLE_WEIGHT),
    "kind:text": (_IMPOSSIBLE_WEIGHT, -1, 0),
    "kind:article": (0, 5, 0),
    "kind:main": (1, 3, 0),
    "kind:headline": (-4, 2, 5),
    "kind:heading": (-4, -1, 0),
    "kind:prose": (-4, 0, 0.5),
    "kind:header": (-4, -4, -4.5),
    "hint:header": (-2, -4, -4.5),
    "hint:content": (1, 2, 1),
    "kind:furniture": (-4, -4, -4),
    "hint:furniture": (-4, -4, -4),
    "in_furniture": (-5, -8, -5),
    "beside_landmark": (-3, -5, -2),
    "beside_story": (-2, -3, -1.5),
    "has_headline": (0, 1.5, 0),
    "length:0": (0, -0.5, 0),
    "length:1": (0, 0.5, 0.5),
    "length:2": (0, 1.5, 1.5),
    "length:3": (0, 2.5, 2.5),
    "links:2": (0, -1.25, -1.25),
    "links:3": (0, -3, -3),
    "share:0": (-1, -1, 0),
    "share:2": (0.5, 1, 0),
    "share:3": (2, 3, 0),
}
# Rows are indexed by parent state. Content occurs only under the article; boilerplate has only boilerplate children.
_PRIOR_EDGE_WEIGHTS = [
    [-1, -4, _IMPOSSIBLE_WEIGHT, 0],
    [_IMPOSSIBLE_WEIGHT, _IMPOSSIBLE_WEIGHT, 0, -3],
    [_IMPOSSIBLE_WEIGHT, _IMPOSSIBLE_WEIGHT, 0, -3],
    [_IMPOSSIBLE_WEIGHT, _IMPOSSIBLE_WEIGHT, _IMPOSSIBLE_WEIGHT, 0],
]
PRIOR = TreeCrf(
    np.array(
        [(*_PRIOR_FEATURE_WEIGHTS.get(name, (0, 0, 0)), 0.0) for name in FEATURES]
    ),
    np.array(_PRIOR_EDGE_WEIGHTS),
)

# An encoded page: the parent index and feature bitmask of each node.
Tree = tuple[Sequence[int], Sequence[int]]


def _encode_tree(nodes: list[Node]) -> Tree:
    return [node.parent for node in nodes], [
        sum(_FEATURE_BITS[name] for name in features(node, nodes[0])) for node in nodes
    ]


def _build_forest(trees: Sequence[Tree]) -> Forest:
    parents, bitmasks = [], []
    for tree_parents, tree_bitmasks in trees:
        parents += [
            parent + len(bitmasks) if parent >= 0 else -1 for parent in tree_parents
        ]
        bitmasks += tree_bitmasks
    return Forest(
        parents,
        (np.array(bitmasks)[:, None] >> np.arange(len(FEATURES)) & 1).astype(float),
    )


def _label_states(nodes: list[Node], main_text: str) -> list[int]:
    """Derive node labels from the known main text. The article is the smallest element containing all its lines."""
    lines = set(main_text.split("\n"))
    match_counts = [int(node.kind == "text" and node.text in lines) for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[index].parent] += match_counts[index]
    states = [CONTENT if count else BOILERPLATE for count in match_counts]
    common_ancestors = [
        index
        for index, node in enumerate(nodes)
        if node.kind != "text" and 0 < match_counts[index] == match_counts[0]
    ]
    for index in common_ancestors:
        states[index] = ARTICLE if index == common_ancestors[-1] else FRAME
    return states


def _sample_pages(
    pages: DataFrame, sample_size: int, select_usable: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Sample ``sample_size`` distinct rows from the output of ``select_usable``, or all of them if there are fewer.

    Pages are sampled by a hash of their HTML. The sampling fraction grows until there are enough rows, so
    ``select_usable`` processes every page only when few are usable.
    """
    sample_key = F.pmod(F.xxhash64("html"), F.lit(1 << 40))
    fraction = 2 * sample_size / max(pages.count(), 1)
    while True:
        candidates_df = pages.filter(
            F.col("html").isNotNull() & (sample_key < fraction * (1 << 40))
        )
        sample_df = checkpoint_to_parquet(
            select_usable(candidates_df)
            .distinct()
            .orderBy(sample_key)
            .limit(sample_size)
        )
        if fraction >= 1 or (num_sampled := sample_df.count()) == sample_size:
            return sample_df
        fraction *= 2 * sample_size / max(num_sampled, 1)


def label_by_landmarks(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> DataFrame:
    """Return (html, text) for a sample of up to ``max_pages`` pages with an ``<article>`` or ``<main>`` landmark.

    These serve as weak labels when no hand-labelled pages are available.
    """

    def extract_landmark_texts(html_docs: list[str]) -> list[str]:
        landmark_nodes = (
            (node for node in parse(html) if node.in_landmark and not node.in_furniture)
            for html in html_docs
        )
        return [
            "\n".join(node.text for node in nodes if node.text)
            for nodes in landmark_nodes
        ]

    def add_labels(candidates_df: DataFrame) -> DataFrame:
        # Pages without either tag have no landmark, so skip parsing them.
        tagged_df = candidates_df.filter(F.col("html").rlike("(?i)<(article|main)"))
        return tagged_df.withColumn(
            "text", text_udf(extract_landmark_texts, "string")("html")
        ).filter("text != ''")

    return _sample_pages(pages.select("html"), max_pages, add_labels)


def _limit_to_node_budget(encoded_df: DataFrame, max_nodes: int) -> DataFrame:
    """Keep pages in ``draw`` order, up to and including the one that brings the total node count to ``max_nodes``."""
    page_sizes = sorted(
        encoded_df.select(
            "draw", F.size(F.flatten("views.parents")).alias("nodes")
        ).collect()
    )
    num_pages = (
        int(np.searchsorted(np.cumsum([page.nodes for page in page_sizes]), max_nodes))
        + 1
    )
    if num_pages >= len(page_sizes):
        return encoded_df
    warnings.warn(
        f"max_nodes={max_nodes} admits only {num_pages} of the {len(page_sizes)} sampled pages",
        stacklevel=3,
    )
    return encoded_df.filter(F.col("draw") < page_sizes[num_pages].draw)


def fit(
    labelled_df: DataFrame,
    max_pages: int = TRAINING_PAGES,
    stiffness: float = 0.5,
    max_nodes: int = TRAINING_NODES,
) -> TreeCrf:
    """Train on up to ``max_pages`` labelled pages (html, text), where ``text`` is the main text, one block per line.

    Each page is augmented with a copy stripped of semantic tags and names, so the model learns not to rely on them.
    ``max_nodes`` bounds training memory: whole pages of any size are added until their total node count reaches it,
    with a warning if any are excluded. ``stiffness`` is the prior's precision per tree. Rows containing nulls are
    ignored; if no rows remain, the prior is returned with a warning.
    """

    def encode_pages(html_docs: list[str], main_texts: list[str]) -> list[list[tuple]]:
        views = ((parse(html), parse(html, anonymous=True)) for html in html_docs)
        return [
            [
                (*_encode_tree(nodes), _label_states(nodes, main_text))
                for nodes in page_views
            ]
            for page_views, main_text in zip(views, main_texts, strict=True)
        ]

    encode_udf = text_udf(
        encode_pages,
        "array<struct<parents array<int>, bits array<long>, states array<int>>>",
    )
    sample_df = _sample_pages(
        labelled_df.select("html", "text"), max_pages, lambda df: df.dropna()
    )
    encoded_df = checkpoint_to_parquet(
        sample_df.select(
            F.xxhash64("html", "text").alias("draw"),
            encode_udf("html", "text").alias("views"),
        )
    )
    examples = sorted(
        _limit_to_node_budget(encoded_df, max_nodes).select(F.inline("views")).collect()
    )
    if not examples:
        warnings.warn(
            "there are no labelled pages to train on, so the model is only the prior",
            stacklevel=2,
        )
        return PRIOR
    states = np.concatenate([example.states for example in examples])
    return PRIOR.fitted(
        _build_forest([example[:2] for example in examples]),
        states,
        stiffness * len(examples),
    )


def extract_main_texts(html_docs: Sequence[str | None], model: TreeCrf) -> list[str]:
    """Return the main text of each HTML document."""
    pages = [parse(html) for html in html_docs]
    marginals, _ = model.marginals(
        _build_forest([_encode_tree(nodes) for nodes in pages])
    )
    keep_masks = np.split(
        marginals[:, BOILERPLATE] < 0.5, np.cumsum([len(nodes) for nodes in pages])[:-1]
    )
    return [
        "\n".join(
            node.text
            for node, keep in zip(nodes, mask, strict=True)
            if keep and node.text
        )
        for nodes, mask in zip(pages, keep_masks, strict=True)
    ]


def extract(pages: DataFrame, model: TreeCrf) -> DataFrame:
    """Add a ``text`` column with the main content blocks of ``html`` in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. ``<br>`` ends a block. Malformed
    HTML never raises an error. Pages that are null, empty or have no article yield ``""``. Only ``html`` is read,
    so duplicate rows get the same text and other columns do not affect the result.
    """

    def extract_pages(html_docs: list[str | None]) -> list[str]:
        return extract_main_texts(html_docs, model)

    return pages.drop("text").withColumn(
        "text", text_udf(extract_pages, "string", 1 << 19)("html")
    )
