"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

On the unit sphere a minimum cosine similarity is a maximum distance, so a pair of nodes can be
pruned when their centres are further apart than that distance plus both radii. The saving depends
on the data: pruning works best on clustered vectors and poorly on high-dimensional noise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    when,
    zeroifnull,
)

from millrace.llm.components import find_component_roots, label_components
from millrace.llm.cover_forest import VectorSpace, build_forest, probe_forest
from millrace.llm.cover_tree import ROOT, Balls, CoverTree, traverse_dual_tree, lengths
from millrace.llm.frames import materialise
from millrace.operators.joins import lookup_join

# A cosine that equals the threshold may come out this much lower in double precision.
_ROUNDING_TOLERANCE = 1e-14


def all_finite(vector: Column) -> Column:
    """Check that the vector is not null and has no null, NaN or infinite element."""
    return forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def find_embedding_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.9, tree_size: int = 4096
) -> DataFrame:
    """Return each ``vec_id`` with its match count ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors match if their cosine similarity is at least ``min_cosine``. Each connected component is
    identified and represented by its minimum id. An ``embedding`` that is null, empty, zero or not
    all finite matches nothing. Short vectors are zero-padded. Rows with a null id are dropped, rows
    sharing an id are deduplicated to their maximum vector, other columns are ignored, and empty
    input gives empty output.

    Identical vectors are indexed once, and tasks return counts and star edges instead of all pairs.
    """
    vectors = _prepare_vectors(embeddings)
    distinct = _deduplicate_vectors(vectors)

    def summarise(left: CoverTree, right: CoverTree) -> Iterator[pa.RecordBatch]:
        yield _summarise_matches(left, right, min_cosine)

    schema = "high long, low long, links long"
    edges = materialise(
        _map_tree_pairs(distinct, min_cosine, tree_size, summarise, schema)
    )
    counts = edges.groupBy(col("high").alias("id")).agg(F.sum("links").alias("links"))
    roots = find_component_roots(edges).withColumnRenamed("high", "id")
    components = distinct.join(counts, "id", "left").join(roots, "id", "left")

    component_id = coalesce("low", "id", "vec_id")
    return lookup_join(vectors, components, ["vector"], "left").select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("weight") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def find_embedding_pairs(
    embeddings: DataFrame, min_cosine: float = 0.9, tree_size: int = 4096
) -> DataFrame:
    """Return all matches as ``(low, high, cosine)``, using the minimum id for identical vectors.

    Edge cases are handled as in ``find_embedding_duplicates``.
    """

    def emit_pairs(left: CoverTree, right: CoverTree) -> Iterator[pa.RecordBatch]:
        for rows, columns, cosines in _links(left, right, min_cosine):
            low, high = np.sort([left.ids[rows], right.ids[columns]], axis=0)
            yield pa.record_batch({"low": low, "high": high, "cosine": cosines})

    distinct = _deduplicate_vectors(_prepare_vectors(embeddings))
    schema = "low long, high long, cosine double"
    return _map_tree_pairs(distinct, min_cosine, tree_size, emit_pairs, schema)


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_valid = all_finite(vector) & exists(vector, lambda x: x != 0)
    by_id = embeddings.filter("vec_id IS NOT NULL").groupBy("vec_id")
    return by_id.agg(F.max(when(is_valid, vector)).alias("vector"))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    by_vector = vectors.filter("vector IS NOT NULL").groupBy("vector")
    min_id = F.min("vec_id").cast("long")
    return materialise(by_vector.agg(min_id.alias("id"), count("*").alias("weight")))


def _map_tree_pairs(
    distinct: DataFrame,
    min_cosine: float,
    tree_size: int,
    compare: Callable[[CoverTree, CoverTree], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` once to each candidate pair of trees, including each tree with itself."""
    trees, regions = build_forest(
        distinct, VectorSpace.sampled(distinct, tree_size, _l2_normalise), tree_size
    )

    def find_targets(tree_id: int, tree: bytes) -> np.ndarray:
        root = CoverTree.from_bytes(tree).balls(ROOT)
        candidates = regions.trees(_may_match(root, regions.balls, min_cosine)[0])
        return candidates[candidates >= tree_id]

    @arrow_udf("array<long>")
    def targets_udf(tree_ids: pa.Array, data: pa.Array) -> pa.Array:
        target_ids = [
            find_targets(i.as_py(), tree.as_py()) for i, tree in zip(tree_ids, data)
        ]
        return pa.array(target_ids, pa.list_(pa.int64()))

    def probe_targets(
        probe: dict, targets: dict[int, CoverTree]
    ) -> Iterator[pa.RecordBatch]:
        left = CoverTree.from_bytes(probe["tree"])
        for target_id, right in targets.items():
            yield from compare(left, left if target_id == probe["tree_id"] else right)

    routes = materialise(
        trees.select("tree_id", targets_udf("tree_id", "tree").alias("hosts"))
    )
    return probe_forest(
        routes.join(trees, "tree_id"), trees, regions, probe_targets, schema
    )


def _l2_normalise(points: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow and underflow when squaring.
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / lengths(points)[:, None]


def _may_match(left: Balls, right: Balls, min_cosine: float) -> np.ndarray:
    max_distance = (2 - 2 * min_cosine) ** 0.5 + left.radii[:, None] + right.radii
    return left.centres @ right.centres.T >= 1 - max_distance * max_distance / 2


def _links(left: CoverTree, right: CoverTree, min_cosine: float) -> Iterator[tuple]:
    """Yield left indices, right indices and cosines of matches between two trees or within one."""

    def should_visit(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return _may_match(left.balls(rows), right.balls(columns), min_cosine)

    for rows, columns in traverse_dual_tree(left, right, should_visit):
        cosines = left.points[rows] @ right.points[columns].T
        is_match = cosines >= min_cosine - _ROUNDING_TOLERANCE
        if left is right:
            is_match &= rows[:, None] < columns
        if is_match.any():
            row, column = is_match.nonzero()
            yield rows[row], columns[column], cosines[is_match]


def _summarise_matches(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> pa.RecordBatch:
    """Return each matched vector's component representative and match count for this tree pair."""
    offset = 0 if left is right else len(left.ids)
    ids = np.concatenate([left.ids[:offset], right.ids])
    labels = np.arange(len(ids))
    counts = np.zeros(len(ids), np.int64)
    for rows, columns, _ in _links(left, right, min_cosine):
        np.add.at(counts, rows, right.weights[columns])
        np.add.at(counts, columns + offset, left.weights[rows])
        labels = label_components(len(ids), labels[rows], labels[columns + offset])[
            labels
        ]
    return pa.record_batch({"high": ids, "low": ids[labels], "links": counts}).filter(
        counts > 0
    )
