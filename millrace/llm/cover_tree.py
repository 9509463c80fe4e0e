"""An in-memory cover tree over the vectors of one task, with dual-tree traversal.

A node covers its descendants within a radius. Its children form an r-net, where r is the next lower
power of two: their centres are more than r apart, the first shares the parent's centre, and every
descendant lies within r of one of them. Levels at which a node wouldn't split are skipped.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import concat_ranges, run_offsets

ROOT = np.zeros(1, np.int64)

# Process nodes in batches to bound the size of the matrix products that compute distances.
_ROW_BATCH_SIZE = 256
_NODE_BATCH_SIZE = 32


class Balls(NamedTuple):
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def padded(cls, centres: np.ndarray, radii: np.ndarray) -> Balls:
        """Create balls with padded radii, so that rounding errors can't prune valid results."""
        return cls(centres, radii + 1e-6 * (radii + lengths(centres)))


class CoverTree(NamedTuple):
    """Node n covers ``size[n]`` points starting at ``start[n]``; the first is its centre."""

    points: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, ids: np.ndarray, weights: np.ndarray
    ) -> CoverTree:
        order = np.argsort(ids, kind="stable")
        max_nodes = 2 * len(ids)
        start, size, n_children = np.zeros(max_nodes, np.int64), *np.ones(
            (2, max_nodes), np.int64
        )
        radius = np.zeros(max_nodes)
        first_child = np.arange(max_nodes)
        size[0], n_nodes, stack = len(ids), 1, [0] * (len(ids) > 1)
        while stack:
            node = stack.pop()
            members = order[start[node] : start[node] + size[node]]
            radius[node], assignments = _assign_child_centres(
                points[members] - points[members[0]]
            )
            by_centre = np.argsort(assignments, kind="stable")
            members[:] = members[by_centre]
            offsets = run_offsets(assignments[by_centre])
            children = n_nodes + np.arange(len(offsets) - 1)
            start[children], size[children] = start[node] + offsets[:-1], np.diff(
                offsets
            )
            first_child[node], n_children[node] = n_nodes, len(children)
            n_nodes += len(children)
            stack += children[size[children] > 1].tolist()
        nodes = (
            column[:n_nodes]
            for column in (start, size, radius, first_child, n_children)
        )
        return cls(points[order], ids[order], weights[order], *nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    def balls(self, nodes: np.ndarray) -> Balls:
        return Balls.padded(self.points[self.start[nodes]], self.radius[nodes])

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes. A leaf is its own only child."""
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])


def traverse_dual_tree(
    left: CoverTree,
    right: CoverTree,
    should_visit: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left and right point indices that cover each unpruned pair exactly once.

    ``should_visit`` takes left and right nodes and returns a mask of the pairs to descend into. It
    is called only after earlier batches are consumed, so its bounds may tighten during traversal.
    """
    stack = [(ROOT, ROOT)]
    while stack:
        rows, columns = stack.pop()
        leaves, internal_nodes = rows[left.size[rows] == 1], rows[left.size[rows] > 1]
        is_leaf = right.size[columns] == 1
        candidates = [
            (batch, columns) for batch in _batch_nodes(internal_nodes, _NODE_BATCH_SIZE)
        ]
        for batch in _batch_nodes(leaves, _ROW_BATCH_SIZE):
            if is_leaf.any():
                yield left.start[batch], right.start[columns[is_leaf]]
            if not is_leaf.all():
                candidates.append((batch, columns[~is_leaf]))
        for batch, right_nodes in candidates:
            if (mask := should_visit(batch, right_nodes)).any():
                next_left = batch[mask.any(axis=1)]
                next_right = right_nodes[mask.any(axis=0)]
                stack.append((left.below(next_left), right.below(next_right)))


def lengths(points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", points, points))


def _assign_child_centres(points: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the covering radius and each point's child centre. The first point is the origin."""
    distances = lengths(points)
    radius = distances.max()
    assignments = np.arange(len(points))
    if not radius:
        return 0.0, assignments
    child_radius = np.ldexp(0.5, np.frexp(np.nextafter(radius, 0))[1])
    assignments[distances <= child_radius] = 0
    margins = distances**2 / 2 - child_radius**2 / 4
    remaining = np.flatnonzero(distances > child_radius)
    while len(remaining):
        candidates = remaining[:_ROW_BATCH_SIZE]
        is_unassigned = np.ones(len(remaining), bool)
        products = points[candidates] @ points[remaining].T - margins[remaining]
        for row, is_covered in enumerate(products >= margins[candidates, None]):
            if is_unassigned[row]:
                assignments[remaining[is_covered & is_unassigned]] = candidates[row]
                is_unassigned &= ~is_covered
        remaining = remaining[is_unassigned]
    return radius, assignments


def _batch_nodes(nodes: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        nodes[start : start + batch_size] for start in range(0, len(nodes), batch_size)
    )
