"""Tree-structured conditional random field (CRF) with exact sum-product inference and MAP weight estimation."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from scorewatch.llm.arrays import find_runs

# Fitting has converged when the largest absolute gradient is at most this value times the prior precision.
TOLERANCE = 0.01


class Forest:
    """A batch of trees with nodes grouped by depth, so message passing is vectorized across each level.

    ``parents`` holds each node's parent index, or -1 for a root. Parents must precede their children.
    ``features`` has one row per node.
    """

    def __init__(self, parents: Sequence[int], features: np.ndarray):
        depths = []
        for parent in parents:
            depths.append(depths[parent] + 1 if parent >= 0 else 0)
        depth_order = np.argsort(depths, kind="stable")
        self.parents = np.array(parents)
        self.features = features
        # Node indices for each level, excluding the roots.
        self.levels = np.split(
            depth_order, find_runs(np.array(depths)[depth_order])[0]
        )[2:]


def _log_sum_exp(log_values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(log_values, axis=axis)


@dataclass(frozen=True)
class TreeCrf:
    """CRF log potentials: ``node_weights[feature, state]`` and ``edge_weights[parent_state, child_state]``."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected edge count for each pair of states."""
        inside_scores = forest.features @ self.node_weights
        upward_messages = np.empty_like(inside_scores)
        for level in reversed(forest.levels):
            upward_messages[level] = _log_sum_exp(
                self.edge_weights + inside_scores[level, None, :], 2
            )
            np.add.at(inside_scores, forest.parents[level], upward_messages[level])

        beliefs = np.exp(inside_scores - _log_sum_exp(inside_scores, 1)[:, None])
        edge_counts = np.zeros_like(self.edge_weights)
        for level in forest.levels:
            conditional_probs = np.exp(
                self.edge_weights
                + inside_scores[level, None, :]
                - upward_messages[level, :, None]
            )
            joint_probs = beliefs[forest.parents[level], :, None] * conditional_probs
            beliefs[level] = joint_probs.sum(axis=1)
            edge_counts += joint_probs.sum(axis=0)
        return beliefs, edge_counts

    def fitted(
        self,
        forest: Forest,
        states: np.ndarray,
        prior_precision: float,
        max_steps: int = 2000,
    ) -> "TreeCrf":
        """Return the MAP fit to ``states`` under a Gaussian prior centered on this model's weights.

        ``prior_precision`` is the prior's inverse variance. The concave objective is maximized with Rprop: each
        weight has its own step size, which grows while its gradient keeps the same sign. Large trees need more
        iterations, so this runs until convergence and warns if ``max_steps`` is reached first.
        """
        labels = np.eye(len(self.edge_weights))[states]
        has_parent = forest.parents >= 0
        observed = np.vstack(
            [
                forest.features.T @ labels,
                labels[forest.parents[has_parent]].T @ labels[has_parent],
            ]
        )
        prior = np.vstack([self.node_weights, self.edge_weights])
        model = self
        weights = prior
        step_sizes = np.full(prior.shape, 0.05)
        last_direction = np.zeros(prior.shape)
        for _ in range(max_steps):
            beliefs, edge_counts = model.marginals(forest)
            expected = np.vstack([forest.features.T @ beliefs, edge_counts])
            gradient = observed - expected - prior_precision * (weights - prior)
            if np.abs(gradient).max() <= TOLERANCE * prior_precision:
                return model
            direction = np.sign(gradient)
            step_sizes *= np.select(
                [direction * last_direction > 0, direction * last_direction < 0],
                [1.2, 0.5],
                1.0,
            )
            last_direction = np.where(direction * last_direction < 0, 0, direction)
            weights = weights + step_sizes * last_direction
            model = TreeCrf(*np.vsplit(weights, [len(self.node_weights)]))
        warnings.warn(f"the fit has not converged in {max_steps} steps", stacklevel=2)
        return model
