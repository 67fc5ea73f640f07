"""Build a packing plan from a length histogram using non-negative least squares (Krell et al., 2021).

A *pattern* is a combination of lengths that fills a sequence. Repeat counts are fitted so that the patterns match
the histogram as closely as possible. The counts are then rounded down, and the remaining pieces are packed with
best-fit decreasing. The cost depends only on the capacity, not on the number of pieces.
"""

from collections import Counter

import numpy as np

# A list of (pattern, repeat count) pairs.
Plan = list[tuple[tuple[int, ...], int]]

# For larger capacities, lengths are rounded up into at most this many length classes before fitting.
MAX_CLASSES = 1024


def enumerate_patterns(capacity: int) -> np.ndarray:
    """Return one row per combination of up to three lengths summing to ``capacity``; 0 marks an empty slot."""
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    patterns = np.stack([capacity - shortest - middle, middle, shortest], axis=1)
    return patterns[patterns[:, 0] >= middle]


class _ActiveSet:
    """Least-squares fit of the active patterns, updated incrementally using their inverse Gram matrix."""

    def __init__(self, patterns: np.ndarray, weights: np.ndarray):
        self.patterns, self.weights = patterns, weights
        self.members = np.empty(0, np.int64)
        self.fit = np.empty(0)
        self._inverse = np.zeros((len(weights), len(weights)))

    def add(self, pattern_idx: int, gradient: float) -> None:
        size = len(self.members)
        column = (
            np.bincount(self.patterns[pattern_idx], minlength=len(self.weights))
            * self.weights
        )
        overlap = column[self.patterns[self.members]].sum(axis=1)
        overlap_indices = np.flatnonzero(overlap)
        direction = np.append(
            -overlap[overlap_indices] @ self._inverse[overlap_indices, :size], 1.0
        )
        schur_complement = (
            column[self.patterns[pattern_idx]].sum() + overlap @ direction[:-1]
        )
        self._inverse[size, : size + 1] = self._inverse[: size + 1, size] = 0
        self._update(direction, 1 / schur_complement)
        self.members = np.append(self.members, pattern_idx)
        self.fit = np.append(self.fit, 0) + direction * gradient / schur_complement

    def remove(self, index: int) -> np.ndarray:
        """Remove a member by moving the last one to its index, and return the remaining members' old indices."""
        last = len(self.members) - 1
        row = self._inverse[index, : last + 1].copy()
        self._update(row, -1 / row[index])
        self._inverse[index, : last + 1] = self._inverse[last, : last + 1]
        self._inverse[: last + 1, index] = self._inverse[: last + 1, last]
        remaining = np.where(np.arange(last) == index, last, np.arange(last))
        self.members, self.fit = (
            self.members[remaining],
            (self.fit - row * self.fit[index] / row[index])[remaining],
        )
        return remaining

    def _update(self, vector: np.ndarray, factor: float) -> None:
        self._inverse[: len(vector), : len(vector)] += np.outer(factor * vector, vector)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, tolerance: float = 0.01
) -> np.ndarray:
    """Fit non-negative pattern repeat counts to ``histogram`` using the Lawson-Hanson algorithm."""
    weights = np.append(0.0, np.ones(len(histogram) - 1))
    active = _ActiveSet(patterns, weights)
    lengths_by_slot = np.ascontiguousarray(patterns.T)
    for _ in range(10 * len(histogram)):
        fitted_histogram = np.bincount(
            patterns[active.members].ravel(), active.fit.repeat(3), len(histogram)
        )
        gradients = (
            (weights * (histogram - fitted_histogram)).take(lengths_by_slot).sum(axis=0)
        )
        best_idx = gradients.argmax()
        if gradients[best_idx] <= max(tolerance, 1e-7 * histogram[:-1].max()):
            break
        feasible = np.append(active.fit, 0)
        active.add(best_idx, gradients[best_idx])
        while len(negative := np.flatnonzero(active.fit < 0)):
            step_sizes = feasible[negative] / (
                feasible[negative] - active.fit[negative]
            )
            feasible += step_sizes.min() * (active.fit - feasible)
            feasible = feasible[active.remove(negative[step_sizes.argmin()])]
    return np.bincount(active.members, active.fit, len(patterns))


def best_fit(histogram: np.ndarray, capacity: int, initial_plan: Plan) -> Plan:
    """Add the pieces to ``initial_plan`` using best-fit decreasing, opening new sequences as needed."""
    by_free_space: list[Plan] = [[] for _ in range(capacity + 1)]
    for pattern, repeats in [((), int(histogram.sum())), *initial_plan]:
        by_free_space[capacity - sum(pattern)].append((pattern, repeats))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            pattern, repeats = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            n_sequences = min(repeats, remaining // per_sequence)
            if n_sequences < repeats:
                by_free_space[free_space].append((pattern, repeats - n_sequences))
            by_free_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_sequences)
            )
            remaining -= n_sequences * per_sequence
    return [entry for entries in by_free_space[:capacity] for entry in entries]


def plan_packing(histogram: np.ndarray) -> Plan:
    """Build a plan with exactly ``histogram[n]`` pieces of each length ``n``. The last index is the capacity."""
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    class_width = -(-capacity // MAX_CLASSES)
    n_classes = capacity // class_width
    by_class = remaining[1 : n_classes * class_width + 1].reshape(
        n_classes, class_width
    )
    counts, patterns = np.append(0, by_class.sum(axis=1)), enumerate_patterns(n_classes)
    patterns = patterns[
        ((counts[patterns] > 0) | (patterns % n_classes == 0)).all(axis=1)
    ]
    fitted = fit_repeats(patterns, counts)

    plan: Plan = []
    for index in np.argsort(-fitted, kind="stable")[: np.count_nonzero(fitted)]:
        slots, n_pending = [slot - 1 for slot in patterns[index].tolist() if slot], int(
            round(fitted[index], 2)
        )
        while n_pending:
            lengths = tuple(
                slot * class_width + 1 + int(by_class[slot].argmax()) for slot in slots
            )
            repeats = min(
                n_pending,
                *(
                    int(remaining[length]) // count
                    for length, count in Counter(lengths).items()
                ),
            )
            if not repeats:
                break
            np.subtract.at(remaining, list(lengths), repeats)
            plan.append((lengths, repeats))
            n_pending -= repeats
    return best_fit(remaining, capacity, plan)
