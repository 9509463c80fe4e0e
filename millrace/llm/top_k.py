"""Exact maximum inner product search using dual-tree traversal of cover trees.

Queries and data are indexed over the same regions. A node pair is pruned when the upper bound from
its bounding balls is below the lowest k-th score among its queries (Curtin and Ram, "Dual-tree
Fast Exact Max-kernel Search", 2014). Each query tree first searches one data tree in its own
region for initial lower bounds, then probes every region that those bounds don't prune. Within a
group of data trees the bounds tighten after each tree, and only the group's top rows are emitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    transform,
)

from millrace.llm.arrays import concat_ranges, run_offsets
from millrace.llm.cover_forest import Regions, VectorSpace, build_forest, probe_forest
from millrace.llm.cover_tree import ROOT, Balls, CoverTree, traverse_dual_tree, lengths
from millrace.llm.embedding_dedup import all_finite
from millrace.llm.frames import materialise

_NO_SCORE = np.iinfo(np.int64).min
_SEARCH_PLAN_SCHEMA = "tree_id long, tree binary, floors array<long>, hosts array<long>"


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, scale: float, tree_size: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantised to floor(scale * x), so scores are exact integers; norms large enough to overflow 64
    bits raise an error. Ties go to the smaller id, and self-matches are excluded. Rows with a null
    id, null vector or non-finite component are dropped. Short vectors are zero-padded, and rows are
    deduplicated by id, keeping the greatest vector. Empty input returns no rows.
    """
    queries = materialise(_quantise(queries, scale))
    # Among identical vectors, only the k + 1 with the smallest ids can be in any query's top k.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    data = (
        _quantise(data, scale)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
    )
    data = materialise(data.drop("copy"))
    space = VectorSpace.sampled(data.union(queries), tree_size)
    query_trees, _ = build_forest(queries, space, tree_size)
    data_trees, regions = build_forest(data, space, tree_size)

    def build_plan(
        query_row: dict, trees_by_id: dict[int, CoverTree]
    ) -> Iterator[pa.RecordBatch]:
        yield _plan_search(query_row, trees_by_id.values(), regions, k)

    def search(
        query_row: dict, trees_by_id: dict[int, CoverTree]
    ) -> Iterator[pa.RecordBatch]:
        top_k = _TopKCandidates(
            CoverTree.from_bytes(query_row["tree"]), k, np.array(query_row["floors"])
        )
        for data_tree in trees_by_id.values():
            top_k.search(data_tree)
        yield top_k.rows()

    start, end = (lit(regions.first_tree)[col("region") + offset] for offset in (0, 1))
    initial_tree_id = start + pmod("tree_id", greatest(end - start, lit(1)))
    initial_probes = query_trees.withColumn("hosts", array(initial_tree_id))
    search_plans = materialise(
        probe_forest(
            initial_probes, data_trees, regions, build_plan, _SEARCH_PLAN_SCHEMA
        )
    )
    candidates = probe_forest(
        search_plans,
        data_trees,
        regions,
        search,
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & all_finite(col("embedding"))
    )
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("id"))
    vector = transform(F.max("embedding"), lambda x: floor(x.cast("double") * scale))
    return by_id.agg(vector.alias("vector")).withColumn("weight", lit(1))


def _plan_search(
    query_row: dict, initial_trees: Iterable[CoverTree], regions: Regions, k: int
) -> pa.RecordBatch:
    """Return a query tree with its initial k-th scores and the data trees that could reach them."""
    query_tree = CoverTree.from_bytes(query_row["tree"])
    top_k = _TopKCandidates(query_tree, k, np.full(len(query_tree.ids), _NO_SCORE))
    for data_tree in initial_trees:
        top_k.search(data_tree)
    candidate_tree_ids = regions.trees(top_k.may_improve(ROOT, regions.balls)[0])
    query_columns = {name: [query_row[name]] for name in ("tree_id", "tree")}
    return pa.record_batch(
        {**query_columns, "floors": [top_k.floors], "hosts": [candidate_tree_ids]}
    )


class _TopKCandidates:
    """Top-k candidates for each query in a tree. ``floors`` are lower bounds on the k-th scores."""

    def __init__(self, query_tree: CoverTree, k: int, floors: np.ndarray) -> None:
        self.floors = floors
        self._queries, self._k = query_tree, k
        self._held = [np.zeros((3, 0), np.int64)]
        self._unsorted = 0

    def search(self, data_tree: CoverTree) -> None:
        """Search a data tree, updating each query's top-k candidates and lower bound."""
        query_tree = self._queries
        max_score = lengths(query_tree.points).max() * lengths(data_tree.points).max()
        if max_score >= 2.0**62:
            raise OverflowError("scores don't fit 64 bits; choose a smaller scale")
        # float64 multiplication is much faster, and is exact as long as the sums fit the mantissa.
        dtype = np.float64 if max_score < 2.0**52 else np.int64
        left, right = (
            tree.points.astype(dtype, copy=False) for tree in (query_tree, data_tree)
        )

        def should_visit(query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
            return self.may_improve(query_nodes, data_tree.balls(data_nodes))

        for rows, columns in traverse_dual_tree(query_tree, data_tree, should_visit):
            self._offer(
                rows,
                data_tree.ids[columns],
                (left[rows] @ right[columns].T).astype(np.int64),
            )
        self._keep_best()

    def rows(self) -> pa.RecordBatch:
        """Return each query's top k matches so far, excluding those below its lower bound."""
        query_indices, vec_id, score = self._held[0]
        query_id = self._queries.ids[query_indices]
        return pa.record_batch({"query_id": query_id, "vec_id": vec_id, "score": score})

    def may_improve(self, nodes: np.ndarray, data_balls: Balls) -> np.ndarray:
        """Return a mask of (node, ball) pairs where a score could reach some query's lower bound."""
        tree = self._queries
        query_balls = self._queries.balls(nodes)
        upper_bounds = query_balls.centres @ data_balls.centres.T
        upper_bounds += np.outer(query_balls.radii, lengths(data_balls.centres))
        upper_bounds += np.outer(
            lengths(query_balls.centres) + query_balls.radii, data_balls.radii
        )
        spans = np.stack(
            [tree.start[nodes], tree.start[nodes] + tree.size[nodes]], axis=1
        )
        lower_bounds = np.minimum.reduceat(np.append(self.floors, 0), spans.ravel())[
            ::2
        ]
        return upper_bounds >= lower_bounds[:, None]

    def _offer(
        self, query_indices: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_candidate = scores >= self.floors[query_indices, None]
        if np.count_nonzero(is_candidate) > 4 * (self._k + 1) * len(query_indices):
            # Keep k + 1 candidates, because one of them may be a self-match.
            cutoff_index = len(vec_ids) - self._k - 1
            is_candidate &= (
                scores
                >= np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
            )
        row, column = np.divmod(np.flatnonzero(is_candidate), len(vec_ids))
        candidates = np.array(
            [query_indices[row], vec_ids[column], scores[row, column]]
        )
        self._held.append(
            candidates[:, self._queries.ids[candidates[0]] != candidates[1]]
        )
        self._unsorted += len(row)
        if self._unsorted >= self._k * len(self.floors) / 4:
            self._keep_best()

    def _keep_best(self) -> None:
        candidates = np.hstack(self._held)
        candidates = candidates[
            :, np.lexsort([candidates[1], -candidates[2], candidates[0]])
        ]
        offsets = run_offsets(candidates[0])
        starts, counts = offsets[:-1], np.diff(offsets)
        query_indices, _, kth_scores = candidates[
            :, starts[counts >= self._k] + self._k - 1
        ]
        self.floors[query_indices] = np.maximum(self.floors[query_indices], kth_scores)
        self._held, self._unsorted = [
            candidates[:, concat_ranges(starts, np.minimum(counts, self._k))]
        ], 0
