"""Selection of sequence packing patterns from a histogram of piece lengths.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The cost depends on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

# Stop fitting once no pattern would gain more than this many repeats; rounding masks smaller gains.
_TOLERANCE = 0.05
# Added to the repeat counts before flooring. Lower offsets leave more pieces to best-fit packing.
_ROUNDING_OFFSETS = (0.5, 0.25, 1e-6, -1.0)


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return repeat counts per pattern that pack exactly ``histogram[n]`` pieces of each length n.

    The capacity is the histogram's last index. Repeat counts are fitted for the patterns that fill
    a sequence exactly, then rounded, and the remaining pieces are packed by best-fit decreasing.
    The rounding offset that produces the fewest sequences is used.
    """
    patterns = enumerate_full_patterns(histogram)
    # Weight long pieces more heavily, because leftover short pieces still pack well.
    weights = np.linspace(0, 1, len(histogram))
    repeats = fit_repeats(patterns, histogram, weights)
    plans = (
        _complete_plan(patterns, repeats + offset, histogram)
        for offset in _ROUNDING_OFFSETS
    )
    return min(plans, key=Counter.total)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that sum to the capacity.

    Each pattern is sorted in descending order and padded with zeros.
    """
    capacity = len(histogram) - 1
    occurs = np.concatenate([[True], histogram[1:] > 0])
    mid, low = np.nonzero(
        np.outer(occurs[: capacity // 2 + 1], occurs[: capacity // 3 + 1])
    )
    high = capacity - mid - low
    return np.stack([high, mid, low], 1)[(high >= mid) & (mid >= low) & occurs[high]]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit repeat counts by weighted non-negative least squares (Lawson-Hanson NNLS).

    The inverse Gram matrix of the selected patterns is updated incrementally as patterns are added
    and removed. The number of selected patterns never exceeds the number of lengths.
    """
    size = len(histogram)
    columns = np.ascontiguousarray(patterns.T)
    norms = sum(weights[a] * (a == b) for a in columns for b in columns)
    rhs = (weights * histogram)[columns].sum(axis=0)
    inverse = _GramInverse(size)
    selected = np.zeros(0, np.intp)
    repeats = np.zeros(0)
    for _ in range(10 * size if len(patterns) else 0):
        fitted_counts = np.bincount(
            patterns[selected].ravel(), np.repeat(repeats, 3), size
        )
        neg_gradient = (weights * (histogram - fitted_counts)).take(columns).sum(axis=0)
        best = neg_gradient.argmax()
        weighted_counts = np.bincount(patterns[best], weights[patterns[best]], size)
        gram_row = weighted_counts[patterns[selected]].sum(axis=1)
        if neg_gradient[best] <= _TOLERANCE * norms[best] or not inverse.add(
            gram_row, norms[best]
        ):
            break
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0.0)
        while (trial := inverse.times(rhs[selected])).min() < 0:
            steps = np.divide(
                repeats,
                repeats - trial,
                np.full(len(selected), np.inf),
                where=trial < 0,
            )
            drop_idx = steps.argmin()
            repeats += steps[drop_idx] * (trial - repeats)
            inverse.replace_by_last(drop_idx)
            selected[drop_idx], repeats[drop_idx] = selected[-1], repeats[-1]
            selected, repeats = selected[:-1], repeats[:-1]
        repeats = trial
    return np.bincount(selected, repeats, len(patterns))


class _GramInverse:
    """An incrementally updated inverse Gram matrix, represented as ``factor.T @ factor``."""

    def __init__(self, max_size: int) -> None:
        self._space = np.zeros((max_size, max_size))
        self._factor = self._space[:0, :0]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.einsum(
            "ij,i->j", self._factor, np.einsum("ij,j->i", self._factor, vector)
        )

    def add(self, gram_row: np.ndarray, squared_norm: float) -> bool:
        """Add a vector, or return False if it is linearly dependent on the existing ones."""
        projection = self.times(gram_row)
        size = len(gram_row)
        schur_complement = squared_norm - gram_row @ projection
        if schur_complement < 1e-9:
            return False
        self._factor = self._space[: size + 1, : size + 1]
        self._factor[:, size] = 0
        self._factor[size] = np.append(-projection, 1) / schur_complement**0.5
        return True

    def replace_by_last(self, index: int) -> None:
        """Remove the vector at ``index`` and move the last vector into its position.

        A Householder reflection zeroes its column except for the last row, which is then dropped.
        """
        factor = self._factor
        normal = factor[:, index].copy()
        normal[-1] += np.copysign(np.linalg.norm(normal), normal[-1])
        factor -= np.outer(
            normal * (2 / (normal @ normal)), np.einsum("ij,i->j", factor, normal)
        )
        factor[:, index] = factor[:, -1]
        self._factor = factor[:-1, :-1]


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Counter[Pattern]:
    """Floor the repeat counts, cap them by the available pieces, and pack the rest by best fit."""
    remaining = histogram.tolist()
    plan: Counter[Pattern] = Counter()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats >= 1)]:
        pattern = tuple(length for length in patterns[index].tolist() if length)
        plan[pattern] = min(
            int(repeats[index]), *(remaining[n] // pattern.count(n) for n in pattern)
        )
        for length in pattern:
            remaining[length] -= plan[pattern]
    return plan + best_fit_decreasing(remaining)


def best_fit_decreasing(histogram: list[int]) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, updating sequences with the same pattern in bulk."""
    capacity = len(histogram) - 1
    bins_by_space: list[list[tuple[Pattern, int]]] = [[] for _ in histogram]
    bins_by_space[capacity].append(((), sum(histogram)))
    for length in range(capacity, 0, -1):
        remaining, space = histogram[length], length
        while remaining:
            while not bins_by_space[space]:
                space += 1
            pattern, count = bins_by_space[space].pop()
            per_bin = min(space // length, remaining)
            filled = min(count, remaining // per_bin)
            if filled < count:
                bins_by_space[space].append((pattern, count - filled))
            bins_by_space[space - per_bin * length].append(
                (pattern + (length,) * per_bin, filled)
            )
            remaining -= filled * per_bin
    plan: Counter[Pattern] = Counter()
    for pattern, count in (
        entry for entries in bins_by_space[:capacity] for entry in entries
    ):
        plan[pattern] += count
    return plan
