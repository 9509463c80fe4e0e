"""Extract the main text of web pages by composite text density.

The metric and content selection follow Sun, Song and Liao, "DOM Based Content Extraction via Text
Density" (2011). Text that the markup identifies as boilerplate counts as link text and is never
returned. Pages are independent, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from millrace.llm.page_tree import Node, parse_page

_PROSE = set("blockquote dl h1 h2 h3 h4 h5 h6 ol p pre ul".split())
# A secondary subtree counts as content if its density sum is at least this fraction of the maximum.
_MIN_SECONDARY_SHARE = 0.4
# Separator length allowed between the links of a link list, such as " | ".
_SEPARATOR_CHARS = 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text``: the main content blocks in page order, one per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty pages, and pages with only boilerplate and links, yield an empty string. All rows are
    kept, including duplicates, and an existing ``text`` column is overwritten. Pages are never
    truncated, and empty input returns no rows.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py() or "") for html in html_batch), pa.string()
        )

    return pages.withColumn("text", extract("html")).drop("html")


def main_text(html: str) -> str:
    """Return the text of the densest subtrees. Ties go to the outer or earlier subtree."""
    nodes = parse_page(html)
    _unmark_wrappers(nodes)
    _propagate_boilerplate(nodes)
    _aggregate_subtree_counts(nodes)
    _propagate_boilerplate(nodes)
    if nodes[0].chars == nodes[0].link_chars:
        return ""
    content = _find_content_roots(nodes)
    for node in nodes:
        if node.parent in content:
            content.add(node)
    return "\n".join(
        n.text for n in nodes if n.text and n in content and not n.is_furniture
    )


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, scaled up when links are rare and to 0 if all text is linked."""
    non_link_chars = node.chars - node.link_chars
    if not non_link_chars:
        return 0.0
    num_tags = max(node.tags, 1)
    link_penalty = node.chars * (
        node.link_chars / non_link_chars + max(body.link_chars, 1) / body.chars
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * num_tags / max(node.link_tags, 1)
    )
    return (
        node.chars
        / num_tags
        * math.log(inverse_link_ratio)
        / math.log(math.log(link_penalty + math.e) + 1)
    )


def _find_content_roots(nodes: list[Node]) -> set[Node]:
    """Find the subtree with the highest sum of child densities, plus any secondary content.

    The threshold is the minimum density on that subtree's path to the body. Each node reachable
    from the body without falling below it contributes its densest subtree as a candidate.
    """
    body = nodes[0]
    density = {node: composite_density(node, body) for node in nodes}
    density_sum = {
        node: sum(density[child] for child in node.children) for node in nodes
    }
    densest: dict[Node, Node] = {}
    for node in reversed(nodes):
        densest[node] = max(
            [node, *(densest[child] for child in node.children)], key=density_sum.get
        )

    path = [densest[body]]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(density[node] for node in path)
    # Treat an enclosing <article> as one unit, so its headings and short sections are included.
    main_root = next((node for node in path if node.tag == "article"), path[0])
    is_section = (
        main_root.tag != "article"
        and main_root.parent
        and main_root.parent.chars < body.chars
    )

    roots = {main_root, *_find_headline(nodes, main_root)}
    reachable = {body}
    for node in nodes:
        if node.parent in reachable and density[node] >= threshold:
            reachable.add(node)
            candidate = densest[node]
            is_large = (
                density_sum[candidate] >= _MIN_SECONDARY_SHARE * density_sum[path[0]]
            )
            if _contains_prose(candidate) and (
                is_large or (is_section and candidate.parent is main_root.parent)
            ):
                roots.add(candidate)
    return roots


def _contains_prose(node: Node) -> bool:
    """Check the node and its children for a prose tag, to exclude comment lists and bare notices."""
    return node.tag in _PROSE or any(child.tag in _PROSE for child in node.children)


def _find_headline(nodes: list[Node], main_root: Node) -> list[Node]:
    """Return the last ``h1`` before the end of the main content, if any."""
    last_leaf = main_root
    while last_leaf.children:
        last_leaf = last_leaf.children[-1]
    return [node for node in nodes[: nodes.index(last_leaf)] if node.tag == "h1"][-1:]


def _unmark_wrappers(nodes: list[Node]) -> None:
    """Clear the boilerplate flag on wrappers, such as forms, around a page's only main landmark."""
    landmarks = (
        [node for node in nodes if node.tag == tag] for tag in ("main", "article")
    )
    candidates = next(filter(None, landmarks), [])
    node = candidates[0] if len(candidates) == 1 else None
    while node:
        node.is_furniture &= node.tag in ("aside", "footer", "nav")
        node = node.parent


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate the boilerplate flag to descendants, except from an article header to its h1."""
    for node in nodes[1:]:
        ancestor = node.parent
        if (
            node.tag == "h1"
            and ancestor.tag == "header"
            and ancestor.parent.tag == "article"
        ):
            ancestor = ancestor.parent
        node.is_furniture |= ancestor.is_furniture


def _aggregate_subtree_counts(nodes: list[Node]) -> None:
    """Aggregate counts over each node's subtree, and flag link lists as boilerplate."""
    for node in reversed(nodes[1:]):
        if node.is_furniture and not node.children:
            node.link_chars = node.chars
        elif node.tag and node.link_tags > 1 and node.tag != "p":
            node.is_furniture |= (
                node.chars - node.link_chars < _SEPARATOR_CHARS * node.link_tags
            )
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.link_tags += 0 if node.is_furniture else node.link_tags
