"""Voronoi partitioning of a region of sets by Jaccard distance, within a single task.

Two sets match if they are within distance e. A set is assigned to its nearest pivot's cell if it
matches that pivot, and to the outer cell otherwise. By the triangle inequality, any set matching a
member of a pivot's cell is within 2e of the pivot, so sets in that window are replicated into the
cell and flagged with ``is_guest``.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import lengths_to_offsets, concat_ranges
from millrace.llm.components import label_components

# Accept a split only if it leaves at most this fraction of the original comparisons.
MAX_SPLIT_COST_RATIO = 0.9


class MatchRule(NamedTuple):
    """Match settings. ``connect_only`` allows skipping pairs already known to be connected."""

    threshold: Fraction
    connect_only: bool
    pivots: int


class Cell(NamedTuple):
    """One partition of a region. All ``settled`` members are in the same connected component."""

    members: np.ndarray
    is_guest: np.ndarray
    settled: np.ndarray


class Region(NamedTuple):
    """Sets stored as their full ``sizes`` and the dictionary-encoded shingles they may share."""

    ids: np.ndarray
    sizes: np.ndarray
    settled: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Region:
        shingle_ids = (
            pc.list_flatten(table["shingles"])
            .combine_chunks()
            .dictionary_encode()
            .indices
        )
        offsets = lengths_to_offsets(pc.list_value_length(table["shingles"]).to_numpy())
        columns = (table[name].to_numpy() for name in ("doc_id", "size", "settled"))
        return cls(*columns, shingle_ids.to_numpy().astype(np.intp), offsets)

    def part(self, cell: Cell) -> Region:
        lengths = np.diff(self.offsets)[cell.members]
        shingles = self.shingles[concat_ranges(self.offsets[cell.members], lengths)]
        columns = self.ids[cell.members], self.sizes[cell.members], cell.settled
        return Region(*columns, shingles, lengths_to_offsets(lengths))


def join(region: Region, rule: MatchRule) -> Iterator[np.ndarray]:
    """Yield the region's matching pairs, splitting it as long as that saves enough comparisons."""
    pending = [region]
    while pending:
        region = pending.pop()
        unsettled = np.flatnonzero(~region.settled)
        if len(unsettled) <= rule.pivots:
            yield _compare(region, unsettled, rule)[0]
            continue
        pairs, cells = split_region(region, unsettled[: rule.pivots], rule)
        yield pairs
        cells = [
            cell
            for cell in cells
            if _count_comparisons(cell.settled) and not cell.is_guest.all()
        ]
        if sum(
            _count_comparisons(c.settled) for c in cells
        ) <= MAX_SPLIT_COST_RATIO * _count_comparisons(region.settled):
            pending += map(region.part, cells)
        else:
            for start in range(rule.pivots, len(unsettled), rule.pivots):
                yield _compare(region, unsettled[start : start + rule.pivots], rule)[0]


def split_region(
    region: Region, pivots: np.ndarray, rule: MatchRule
) -> tuple[np.ndarray, list[Cell]]:
    """Return the pivots' matching pairs and the cells covering other matches, outer cell last."""
    pairs, is_match, distances = _compare(region, pivots, rule)
    nearest_pivot = np.where(is_match, distances, np.inf).argmin(axis=0)
    assignments = np.where(is_match.any(axis=0), nearest_pivot, len(pivots))
    assignments[pivots] = -1
    in_window = distances <= 2 * float(1 - rule.threshold) + 1e-9
    components = label_components(len(pivots), *is_match[:, pivots].nonzero())

    cells = []
    for cell_id, component in enumerate(components):
        # Search for cross-cell matches only in the lower-numbered cell.
        is_replica = in_window[cell_id] & (assignments > cell_id)
        if rule.connect_only:
            is_replica &= ~is_match[components == component].any(axis=0)
        members = np.flatnonzero(is_replica | (assignments == cell_id))
        cells.append(
            Cell(members, is_replica[members], ~is_replica[members] & rule.connect_only)
        )
    outer = np.flatnonzero(assignments == len(pivots))
    return pairs, [
        *cells,
        Cell(outer, np.zeros(len(outer), bool), region.settled[outer]),
    ]


def _compare(
    region: Region, probes: np.ndarray, rule: MatchRule
) -> tuple[np.ndarray, ...]:
    """Return the probes' matching ID pairs and the probe-by-set match and distance matrices."""
    overlap = np.empty((len(probes), len(region.ids)), np.int64)
    in_probe = np.zeros(region.shingles.max() + 1, np.int32)
    for row, probe in enumerate(probes):
        probe_shingles = region.shingles[
            region.offsets[probe] : region.offsets[probe + 1]
        ]
        in_probe[probe_shingles] = 1
        overlap[row] = np.add.reduceat(
            in_probe[region.shingles], region.offsets[:-1], dtype=np.int32
        )
        in_probe[probe_shingles] = 0
    overlap[np.arange(len(probes)), probes] = 0
    union = region.sizes[probes, None] + region.sizes - overlap
    is_match = overlap * rule.threshold.denominator >= union * rule.threshold.numerator
    row, column = is_match.nonzero()
    return region.ids[np.array([probes[row], column])], is_match, 1 - overlap / union


def _count_comparisons(settled: np.ndarray) -> int:
    return np.count_nonzero(~settled) * (len(settled) - 1)
