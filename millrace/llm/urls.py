"""Classify URLs with explicit rules, falling back to a tree of path templates.

Each host's tree is built level by level from its distinct normalised paths (shapes). Every step is
an aggregation or a lookup join, so a skewed host with a third of all pages costs no more than the
same number of pages spread across other hosts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    when,
)

from millrace.llm.frames import materialise, unwrap_struct
from millrace.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_COUNTS = ("pages", "seen", "bad")


class Rule(NamedTuple):
    """A URL rule that matches a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring template trees.

    A template is blocked if its smoothed bad-page rate reaches ``min_purity``. The rate is smoothed
    towards its siblings' rate with a pseudo-count of ``smoothing``, recursively up to the host,
    which uses ``prior``. An unlabelled page counts as a good page with ``unlabelled_weight``.
    A branch differs significantly from its parent if it has at least ``min_pages`` pages and its
    rate is more than ``min_z`` standard errors away. Paths are truncated to ``max_depth`` segments,
    with a single wildcard replacing the rest.
    """

    min_purity: float = 0.7
    prior: float = 0.5
    smoothing: float = 1.0
    unlabelled_weight: float = 0.0
    min_pages: int = 3
    min_z: float = 2.0
    purity_bands: int = 5
    max_depth: int = 6


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host`` and ``path`` from ``url``, the longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://``, with ASCII letters lowercased, and the path ends at ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. Rule and verdict are null if no rule
    matches; ties on length go to the first rule. Existing columns with these names are overwritten.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rule_names, verdicts = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        is_match = host_matches & col("path").startswith(rule.path)
        rule_names.append(when(is_match, rule.host + rule.path))
        verdicts.append(when(is_match, rule.verdict))
    null = lit(None).cast("string")
    rule_cols = {
        "rule": coalesce(*rule_names, null),
        "verdict": coalesce(*verdicts, null),
    }
    return pages.withColumns({"host": host, "path": path}).withColumns(rule_cols)


def classify_by_template(
    pages: DataFrame, is_bad: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Add ``template`` and ``purity`` to the output of ``apply_rules`` and fill in null verdicts.

    ``is_bad`` is the page label, or null if unknown. Pages without a host are grouped under the
    empty host, and duplicate rows are each counted. All rows are preserved, and existing columns
    with these names are overwritten. URLs may be of any length, and empty input returns no rows.
    """
    normalised = pages.select(
        struct("*").alias("page"),
        "host",
        _normalise_path(col("path"), settings.max_depth).alias("shape"),
        is_bad.alias("is_bad"),
    )
    weighted_unlabelled = count_if(isnull("is_bad")) * settings.unlabelled_weight
    shapes = normalised.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        (count("is_bad") + weighted_unlabelled).alias("seen"),
        count_if("is_bad").alias("bad"),
    )
    templates = _build_template_trees(materialise(shapes), settings)
    template_verdict = when(col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return unwrap_struct(
        lookup_join(normalised, templates, ["host", "shape"]),
        "page",
        verdict=coalesce("page.verdict", template_verdict),
        template=col("template"),
        purity=col("purity"),
    )


def _normalise_path(path: Column, max_depth: int) -> Column:
    """Split a path into segments, replacing long hexadecimal IDs and numbers with wildcards."""
    path = regexp_replace(
        path, r"(?<![^/_.])(?=[a-fA-F-]*+\d)[0-9a-fA-F-]{16,}+", "{id}"
    )
    segments = array_remove(split(regexp_replace(path, r"\d+", "{n}"), "/"), "")
    truncated = array_append(F.slice(segments, 1, max_depth), "**")
    return when(size(segments) > max_depth, truncated).otherwise(segments)


def _build_template_trees(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute each shape's ``template`` and ``purity``, tracking its current node at each level."""
    roots = _sum_counts_by(shapes, "host").select(
        "host", _node_struct(lit(""), lit(settings.prior))
    )
    depth = shapes.agg(F.max(size("shape"))).first()[0] or 0
    shapes = materialise(lookup_join(shapes, roots, ["host"]))
    for level in range(depth):
        shapes = shapes.withColumnRenamed("node", "parent")
        shapes = shapes.withColumn("segment", get("shape", level))
        branch_keys = ["host", "parent", "segment"]
        children = _merge_branches(
            materialise(_sum_counts_by(shapes, *branch_keys)), settings
        )
        shapes = materialise(
            lookup_join(shapes, children, branch_keys).drop("parent", "segment")
        )
    return shapes.select(
        "host",
        "shape",
        concat("host", "node.template").alias("template"),
        _purity("node", settings).alias("purity"),
    )


def _merge_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each branch to the ``node`` it is merged into.

    Rare branches and those not significantly different from their parent merge into its wildcard
    child. The rest merge with siblings whose bad-page rate is in the same band. Paths that end at
    the parent get a separate node.
    """
    pages, seen, bad = map(col, _COUNTS)
    parent_rate = _purity("parent", settings)
    is_frequent = pages >= settings.min_pages
    is_significant = F.abs(bad - seen * parent_rate) > settings.min_z * sqrt(
        seen * parent_rate * (1 - parent_rate)
    )
    band = when(
        is_frequent & is_significant, F.round(bad / seen * (settings.purity_bands - 1))
    )
    branches = branches.withColumn("band", when(isnull("segment"), -1).otherwise(band))

    node_keys = ["host", "parent", "band"]
    min_segment = F.min("segment")
    max_segment = F.max("segment")
    node_name = (
        when(min_segment.isNull(), "")
        .when(
            (min_segment == max_segment) & bool_or(is_frequent),
            concat(lit("/"), min_segment),
        )
        .when(isnull("band"), "/*")
        .otherwise(format_string("/{%s..%s}", min_segment, max_segment))
    )
    merged = branches.groupBy(node_keys).agg(
        node_name.alias("name"), *_count_aggregates()
    )
    # Derive the prior from siblings only, to avoid counting a page at multiple levels.
    sibling_rate = _smoothed_rate(
        col("parent.bad") - bad, col("parent.seen") - seen, "parent", settings
    )
    nodes = merged.select(
        *node_keys, _node_struct(concat("parent.template", "name"), sibling_rate)
    )
    return lookup_join(branches, nodes, node_keys).select(
        "host", "parent", "segment", "node"
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNTS]


def _sum_counts_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*_count_aggregates())


def _node_struct(template: Column, prior: Column) -> Column:
    return struct(
        template.alias("template"), prior.alias("prior"), "seen", "bad"
    ).alias("node")


def _purity(node_col: str, settings: TreeSettings) -> Column:
    return _smoothed_rate(
        col(f"{node_col}.bad"), col(f"{node_col}.seen"), node_col, settings
    )


def _smoothed_rate(
    bad: Column, seen: Column, node_col: str, settings: TreeSettings
) -> Column:
    return (bad + settings.smoothing * col(f"{node_col}.prior")) / (
        seen + settings.smoothing
    )
