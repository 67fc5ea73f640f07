"""Decision trees applied to one batch of rows inside a task."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A split on the input column numbered ``feature``, or, where that is None, a leaf."""

    value: float = 0.0
    cover: int = 0
    feature: int | None = None
    threshold: float = 0.0
    missing_left: bool = False
    left: int = 0
    right: int = 0
    gain: float = 0.0


# The root comes first, and children are given by their position.
Tree = Sequence[Node]
Router = Callable[[np.ndarray, Node], np.ndarray]


def goes_left(values: np.ndarray, split: Node) -> np.ndarray:
    """Which values take the left branch. Any comparison with NaN, the missing value, is false."""
    return (
        ~(values > split.threshold) if split.missing_left else values <= split.threshold
    )


def _evaluate_subtree(
    tree: Tree, position: int, columns: Sequence[np.ndarray], route: Router
):
    # As a closure that calls itself, this would keep the columns alive until the next garbage collection.
    node = tree[position]
    if node.feature is None:
        return np.min_scalar_type(-len(tree)).type(position)
    left = _evaluate_subtree(tree, node.left, columns, route)
    right = _evaluate_subtree(tree, node.right, columns, route)
    return right + route(columns[node.feature], node) * (left - right)


def leaf_indices(
    tree: Tree, columns: Sequence[np.ndarray], route: Router = goes_left
) -> np.ndarray:
    """The position of the leaf that each row reaches.

    Every split is evaluated for all rows. Whole-column arithmetic is several times faster than following
    each row down its own path.
    """
    return np.broadcast_to(_evaluate_subtree(tree, 0, columns, route), len(columns[0]))


def node_values(tree: Tree) -> np.ndarray:
    """The nodes' values by position."""
    return np.array([node.value for node in tree])


def leaf_values(
    tree: Tree, columns: Sequence[np.ndarray], route: Router = goes_left
) -> np.ndarray:
    """What the tree adds to each row's margin."""
    return node_values(tree).take(leaf_indices(tree, columns, route))


def add_trees(
    margin: float | np.ndarray,
    trees: Iterable[Tree],
    columns: Sequence[np.ndarray],
    route: Router = goes_left,
) -> np.ndarray:
    """The margins after the given trees, added in order."""
    total = np.zeros(len(columns[0])) + margin
    for tree in trees:
        total += leaf_values(tree, columns, route)
    return total


def probabilities(margins: np.ndarray) -> np.ndarray:
    """Scores from margins. A margin so low that the exponential overflows has the score 0."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))
