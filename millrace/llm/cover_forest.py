"""Index a DataFrame of vectors as a DataFrame of cover trees.

Each vector is assigned to the region of its nearest pivot, and each region is hash-partitioned into
enough trees to keep them near a target size, regardless of skew. A region is a bounding ball like
any node, so it forms the top level of a dual-tree traversal: a tree probes only the trees of
regions that it can't prune.

Consecutive trees form bounded-size groups (groves), and all probes from one group to another run in
one task. A tree is therefore shuffled once per group it is compared with, not once per tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from millrace.llm.arrays import flatten_lists, lengths_to_offsets, concat_ranges
from millrace.llm.cover_tree import Balls, CoverTree, lengths
from millrace.llm.frames import limit_arrow_batches, materialise

# Only the pivots and one row of statistics per pivot are collected to the driver.
MAX_REGIONS = 2048

_ROW_BATCH_SIZE = 1024
_TREE_GROUP_BYTES = 64 << 20

# Called with a probe row and its target trees in one tree group, keyed by tree id.
ProbeFunction = Callable[[dict, dict[int, CoverTree]], Iterable[pa.RecordBatch]]


class VectorSpace(NamedTuple):
    """Converts vectors to points by zero-padding them to the pivot dimension, then projecting."""

    pivots: np.ndarray
    project: Callable[[np.ndarray], np.ndarray]

    @classmethod
    def sampled(
        cls,
        vectors: DataFrame,
        tree_size: int,
        project: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> VectorSpace:
        """Create a space by sampling about one pivot per tree from the ``vector`` column."""
        count, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
        n_regions = min(count // tree_size + 1, MAX_REGIONS)
        sample = (
            vectors.orderBy(xxhash64("id")).limit(n_regions).select("vector").toArrow()
        )
        empty_space = cls(np.zeros((0, dim or 1)), project)
        return cls(empty_space.points(sample["vector"]), project)

    def points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        values, sizes = flatten_lists(vectors)
        points = np.zeros((len(sizes), self.pivots.shape[1]))
        points[np.arange(points.shape[1]) < sizes[:, None]] = values
        return self.project(points)

    def tree_bytes(self, tree_size: int) -> int:
        return tree_size * self.pivots.shape[1] * self.pivots.itemsize

    def locate(self, vectors: pa.Array) -> pa.StructArray:
        points = self.points(vectors)
        nearest = (points @ self.pivots.T - lengths(self.pivots) ** 2 / 2).argmax(
            axis=1
        )
        columns = [nearest.astype(np.int32), lengths(points - self.pivots[nearest])]
        return pa.StructArray.from_arrays(columns, ["region", "distance"])


class Regions(NamedTuple):
    """Region r is the bounding ball of the trees ``first_tree[r]`` up to ``first_tree[r + 1]``."""

    balls: Balls
    first_tree: np.ndarray
    trees_per_grove: int

    def trees(self, region_mask: np.ndarray) -> np.ndarray:
        return concat_ranges(
            self.first_tree[:-1][region_mask], np.diff(self.first_tree)[region_mask]
        )


def build_forest(
    vectors: DataFrame, space: VectorSpace, tree_size: int
) -> tuple[DataFrame, Regions]:
    """Index ``(id, vector, weight)`` rows as materialised ``(tree_id, region, tree)`` rows."""

    @arrow_udf("region int, distance double")
    def assign_region(batch: pa.Array) -> pa.Array:
        offsets = range(0, len(batch), _ROW_BATCH_SIZE)
        return pa.concat_arrays(
            [space.locate(batch.slice(i, _ROW_BATCH_SIZE)) for i in offsets]
        )

    def build_tree(rows: pa.Table) -> pa.Table:
        points = space.points(rows["vector"])
        tree = CoverTree.build(points, rows["id"].to_numpy(), rows["weight"].to_numpy())
        return rows.select(["tree_id", "region"])[:1].append_column(
            "tree", [[tree.to_bytes()]]
        )

    assigned = vectors.withColumn("place", assign_region("vector"))
    assigned = materialise(assigned.select("id", "vector", "weight", "place.*"))
    counts = np.zeros(len(space.pivots), np.int64)
    radii = np.zeros(len(space.pivots))
    region_stats = assigned.groupBy("region").agg(F.count("*"), F.max("distance"))
    for region, count, radius in region_stats.collect():
        counts[region], radii[region] = count, radius
    first_tree = lengths_to_offsets(-(-counts // tree_size))
    # Use smaller tree groups for a small forest, so that every core gets a pair of groups.
    min_groups = math.isqrt(2 * vectors.sparkSession.sparkContext.defaultParallelism)
    group_size = min(
        _TREE_GROUP_BYTES // space.tree_bytes(tree_size),
        -(-first_tree[-1] // min_groups),
    )
    regions = Regions(
        Balls.padded(space.pivots, radii), first_tree, max(int(group_size), 1)
    )

    start, end = (lit(regions.first_tree)[col("region") + offset] for offset in (0, 1))
    bucketed = assigned.withColumn("tree_id", start + pmod(xxhash64("id"), end - start))
    schema = "tree_id long, region int, tree binary"
    return (
        materialise(bucketed.groupBy("tree_id").applyInArrow(build_tree, schema)),
        regions,
    )


def probe_forest(
    probes: DataFrame,
    trees: DataFrame,
    regions: Regions,
    probe_fn: ProbeFunction,
    schema: str,
) -> DataFrame:
    """Apply ``probe_fn`` to each probe row, once per tree group containing any of its targets.

    ``probes`` has a ``tree_id``, lists its target tree ids in ``hosts``, and is read twice. Target
    trees that don't exist are skipped.
    """

    def get_group_id(tree_id: Column) -> Column:
        return floor(tree_id / regions.trees_per_grove)

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_iter_rows(batches), itemgetter("origin", "goal")):
            loaded = {}
            for row in rows:
                if row["hosts"] is None:
                    loaded[row["tree_id"]] = CoverTree.from_bytes(row["tree"])
                else:
                    yield from probe_fn(
                        row, {i: loaded[i] for i in row["hosts"] if i in loaded}
                    )

    limit_arrow_batches(probes)
    routed = (
        probes.withColumn("origin", get_group_id(col("tree_id")))
        .withColumn("goal", explode(array_distinct(transform("hosts", get_group_id))))
        .withColumn(
            "hosts", F.filter("hosts", lambda x: get_group_id(x) == col("goal"))
        )
    )
    target_ids = routed.select(
        "origin", "goal", explode("hosts").alias("tree_id")
    ).distinct()
    targets = target_ids.join(trees.select("tree_id", "tree"), "tree_id")
    combined = routed.unionByName(targets, allowMissingColumns=True).repartition(
        "origin", "goal"
    )
    targets_first = combined.sortWithinPartitions("origin", "goal", isnotnull("hosts"))
    return targets_first.mapInArrow(probe_partition, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Convert rows to dicts one at a time, because each holds a whole tree."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]
