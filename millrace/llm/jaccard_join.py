"""An exact Jaccard self-join of documents, implemented as a recursive metric-space join.

Pivots partition a region into Voronoi cells, documents near a cell are replicated into it, and the
cells are joined recursively: by Spark while they are large, and within a single task after that.

Unrelated documents are all at distance 1 from each other, so no pivot can separate them. The
initial regions therefore come from prefix filtering: documents are grouped by the minimum id of the
documents containing each of their rarest shingles. These regions overlap, and every matching pair
falls within at least one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.folders import discarding_intermediates
from millrace.llm import voronoi
from millrace.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    contract_edges,
    link_batch,
)
from millrace.llm.frames import materialise
from millrace.llm.shingles import find_shared_shingles
from millrace.llm.voronoi import Region, MatchRule
from millrace.operators.joins import lookup_join

# Fixed cost per set on top of its shingles, which caps the row count of slices of tiny sets.
_SET_OVERHEAD = 100
_MEMBER = ("region", "doc_id", "volume", "settled")
_PLACED_SCHEMA = (
    "parent long, cell int, doc_id long, volume int, is_guest boolean, settled boolean"
)


def jaccard_components(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    pivots: int = 16,
    slice_shingles: int = 1 << 20,
) -> DataFrame:
    """Return each ``doc_id``, its ``n_shingles`` and ``component_id`` (its component's minimum id).

    Text is tokenised on ASCII whitespace, with A to Z lowercased. A document's set holds its
    distinct shingles of ``width`` words, or one shingle of all its words if it is shorter. Sets
    match if their Jaccard similarity is at least ``threshold``. Null or blank text has an empty set
    and matches nothing. Rows sharing a ``doc_id`` are assumed to be duplicates and give one row;
    rows with a null id are dropped. Text is never truncated, other columns are ignored, and empty
    input gives empty output.

    Identical sets are joined once, and documents that are already connected aren't compared, so the
    cost of a large cluster of duplicates or near-duplicates is linear in its size. A task holds a
    few slices of about ``slice_shingles`` shingles at a time.
    """
    rule = MatchRule(_to_fraction(threshold), True, pivots)
    profiles, sets = _deduplicate_sets(documents, rule, width)
    roots = find_component_roots(_links(sets, rule, slice_shingles))
    components = sets.join(roots, col("doc_id") == col("high"), "left")
    components = components.select("digest", coalesce("low", "doc_id").alias("root"))
    return profiles.join(components, "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
    )


def jaccard_pairs(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    pivots: int = 16,
    slice_shingles: int = 1 << 20,
) -> DataFrame:
    """Return all matching pairs as ``(high, low, is_copy)``.

    Shingling and edge cases follow ``jaccard_components``. Documents with identical sets are paired
    as copies with their minimum id, which represents them in all other matches.
    """
    rule = MatchRule(_to_fraction(threshold), False, pivots)
    profiles, sets = _deduplicate_sets(documents, rule, width)
    copies = profiles.join(sets.select("digest", col("doc_id").alias("low")), "digest")
    copies = copies.filter("doc_id > low").selectExpr(
        "doc_id AS high", "low", "true AS is_copy"
    )
    edges = _links(sets, rule, slice_shingles).distinct()
    return copies.union(edges.withColumn("is_copy", lit(False)))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep each component's minimum ``doc_id`` and any rows with a null id, with all columns."""
    with discarding_intermediates():
        components = jaccard_components(documents, threshold, width)
        duplicates = materialise(
            components.filter("doc_id > component_id").select("doc_id")
        )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _meets_min_overlap(overlap: Column, rule: MatchRule) -> Column:
    """Check whether ``overlap`` shared shingles could be enough for a set of ``size`` to match."""
    required = col("size") * rule.threshold.numerator
    return (overlap > 0) & (
        overlap.cast("long") * rule.threshold.denominator >= required
    )


def _deduplicate_sets(
    documents: DataFrame, rule: MatchRule, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return every document with its set's ``digest``, and the distinct sets that could match."""
    may_match = _meets_min_overlap(size("shingles"), rule)
    shingles = when(may_match, sort_array(array_distinct("shingles")))
    profiles = find_shared_shingles(documents, width).withColumn("shingles", shingles)
    digest = struct(
        xxhash64("shingles").alias("first"),
        F.hash("shingles").alias("second"),
        when(~size("shingles").eqNullSafe(col("size")), col("doc_id")).alias("owner"),
    )
    profiles = materialise(profiles.withColumn("digest", digest))
    sets = (
        profiles.filter("shingles IS NOT NULL")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), first("shingles").alias("shingles"))
    )
    return profiles.drop("shingles"), materialise(sets)


@discarding_intermediates()
def _build_initial_regions(sets: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the initial regions, with one row per member.

    Two matching sets share the region of the minimum ``doc_id`` containing their rarest common
    shingle. A set is assigned to the region of each of its shingles that could be that shingle,
    given the sizes of the other sets containing it.

    Overlapping regions are not merged. The larger the corpus, the more often unrelated texts share
    a rare shingle by chance, and merging on these would produce one giant region.
    """
    prefixes = materialise(_prefix_shingles(sets, rule))
    shingle_stats = prefixes.groupBy("shingle").agg(
        count("*").alias("n"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("widest"),
    )
    members = lookup_join(prefixes, shingle_stats.filter("n > 1"), ["shingle"])
    members = members.filter("least_size <= reach AND size <= widest")
    members = materialise(members.select("region", "doc_id", "volume").distinct())
    return members.withColumn("settled", lit(False))


def _prefix_shingles(sets: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each set's prefix: shingles followed, in rarest-first order, by enough for a match.

    ``reach`` is the size of the largest set that could match on that shingle and the later ones.
    """
    volume = (size("shingles") + _SET_OVERHEAD).alias("volume")
    postings = sets.select("doc_id", "size", volume, "shingles")
    postings = postings.select(
        "doc_id", "size", "volume", explode("shingles").alias("shingle")
    )
    doc_freqs = postings.groupBy("shingle").agg(
        count("*").alias("n"), F.min("doc_id").alias("region")
    )
    suffix_size = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("n"), "shingle")
    )
    # A threshold that was rounded to zero allows any size.
    num, denom = (rule.threshold or Fraction(1, 1 << 32)).as_integer_ratio()
    max_match_size = expr(f"onward * {num + denom}L div {num} - size").alias("reach")
    return (
        lookup_join(postings, materialise(doc_freqs.filter("n > 1")), ["shingle"])
        .withColumn("onward", suffix_size)
        .filter(_meets_min_overlap(col("onward"), rule))
        .select("shingle", "region", "doc_id", "size", "volume", max_match_size)
    )


def _links(sets: DataFrame, rule: MatchRule, slice_shingles: int) -> DataFrame:
    """Find matches by splitting large regions level by level, then joining the rest in tasks."""
    contents = sets.select("doc_id", "size", "shingles")
    members = _build_initial_regions(sets, rule)
    edges = []
    leaves = []
    while True:
        members = materialise(
            _with_slice_counts(members.select(*_MEMBER), slice_shingles)
        )
        leaves.append(members.filter("slices = 1"))
        oversized = members.filter("slices > 1")
        if oversized.isEmpty():
            break
        split_df = materialise(_split_regions(oversized.join(contents, "doc_id"), rule))
        edges.append(split_df.filter("low IS NOT NULL").select("high", "low"))
        members = split_df.filter("low IS NULL").withColumn(
            "region", xxhash64("parent", "cell")
        )
        cells = members.groupBy("parent", "region").agg(
            _comparison_cost(), every("is_guest").alias("idle")
        )
        cells = cells.filter("NOT idle")
        costs = cells.groupBy(col("parent").alias("region")).agg(
            F.sum("work").alias("rest")
        )
        unsplittable = (
            oversized.groupBy("region").agg(_comparison_cost()).join(costs, "region")
        )
        unsplittable = materialise(
            unsplittable.filter(f"rest > {voronoi.MAX_SPLIT_COST_RATIO} * work").select(
                "region"
            )
        )
        leaves.append(lookup_join(oversized, unsplittable, ["region"], "left_semi"))
        cells = cells.join(
            unsplittable.withColumnRenamed("region", "parent"), "parent", "left_anti"
        )
        members = lookup_join(members, cells.select("region"), ["region"], "left_semi")
    tile_edges = _join_in_tiles(
        reduce(DataFrame.union, leaves).join(contents, "doc_id"), rule
    )
    return reduce(DataFrame.union, edges, tile_edges)


def _comparison_cost() -> Column:
    return (count_if(~col("settled")).cast("double") * (count("*") - 1)).alias("work")


def _with_slice_counts(members: DataFrame, capacity: int) -> DataFrame:
    """Drop finished regions and add each region's slice counts for all and unsettled members."""
    region_stats = members.groupBy("region").agg(
        _comparison_cost(),
        ceil(F.sum("volume") / capacity).alias("slices"),
        ceil(F.sum(when(~col("settled"), col("volume"))) / capacity).alias(
            "open_slices"
        ),
    )
    return lookup_join(
        members, region_stats.filter("work > 0").drop("work"), ["region"]
    )


def _split_regions(members: DataFrame, rule: MatchRule) -> DataFrame:
    """Replicate each region's pivots to all its slices; return edges and the new cells' members."""
    hash_order = Window.partitionBy("region").orderBy(xxhash64("region", "doc_id"))
    pivots = members.filter("NOT settled").withColumn(
        "pivot", row_number().over(hash_order)
    )
    pivots = pivots.filter(col("pivot") <= rule.pivots)
    pivots = pivots.withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
    sliced = members.withColumn("slice", pmod(xxhash64("doc_id"), "slices"))

    def split_slice(rows: pa.Table) -> pa.Table:
        return _split_slice(rows, rule)

    slices = sliced.unionByName(pivots, allowMissingColumns=True).groupBy(
        "region", "slice"
    )
    return slices.applyInArrow(split_slice, f"{_PLACED_SCHEMA}, {EDGE_SCHEMA}")


def _split_slice(rows: pa.Table, rule: MatchRule) -> pa.Table:
    rows = rows.sort_by("pivot")
    ids = rows["doc_id"].to_numpy()
    n_pivots = len(rows) - rows["pivot"].null_count
    rows = rows.filter((np.arange(len(ids)) < n_pivots) | ~np.isin(ids, ids[:n_pivots]))
    edges, cells = voronoi.split_region(Region.of(rows), np.arange(n_pivots), rule)
    members, is_replica, settled = map(np.concatenate, zip(*cells))
    cell_ids = np.repeat(
        np.arange(len(cells), dtype=np.int32), [len(c.members) for c in cells]
    )
    cell_rows = rows.select(["region", "doc_id", "volume"]).take(members)
    assignments = {
        "parent": cell_rows["region"],
        "cell": cell_ids,
        "doc_id": cell_rows["doc_id"],
    }
    assignments |= {
        "volume": cell_rows["volume"],
        "is_guest": is_replica,
        "settled": settled,
    }
    if rule.connect_only:
        edges = np.hstack([edges[:, :0], *contract_edges([edges])])
    tables = [pa.table(assignments), pa.table(link_batch(edges))]
    return pa.concat_tables(tables, promote_options="default")


def _join_in_tiles(members: DataFrame, rule: MatchRule) -> DataFrame:
    """Self-join each region in one task or, if it is large and unsplittable, in pairs of slices.

    Unsettled members go in the first slices, and only pairs including one of those are generated.
    """
    slices = col("slices")
    open_slices = col("open_slices")
    slice_id = pmod(
        xxhash64("doc_id"), when(col("settled"), slices).otherwise(open_slices)
    )
    other_ids = sequence(
        lit(0), when(slice_id < open_slices, slices).otherwise(open_slices) - 1
    )
    tiles = transform(
        other_ids, lambda x: least(slice_id, x) * slices + greatest(slice_id, x)
    )
    tiled = members.select(
        "region",
        explode(tiles).alias("tile"),
        xxhash64("region", "doc_id").alias("chance"),
        *("doc_id", "size", "settled", "shingles"),
    )

    def join_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = voronoi.join(
            Region.of(pa.Table.from_batches(batches).sort_by("chance")), rule
        )
        return map(link_batch, contract_edges(edges) if rule.connect_only else edges)

    return tiled.groupBy("region", "tile").applyInArrow(join_tile, EDGE_SCHEMA)
