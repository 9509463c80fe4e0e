"""Lenient HTML parsing into an element tree with the counts needed for text density scoring."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = _BOILERPLATE_TAGS | set(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure h1"
    " h2 h3 h4 h5 h6 hgroup hr legend li main ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog foot footer masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " share sidebar social sponsor sponsored subscribe topbar widget header".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|with|without|no)[-_]\S+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Node:
    """A block element, or a leaf node holding the inline text between two block tags.

    Counts cover only this node until its descendants' counts are aggregated into it.
    """

    tag: str
    parent: Node | None
    is_furniture: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    children: list[Node] = field(default_factory=list)


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Nesting depth is unlimited."""
    parser = _PageParser()
    # HTMLParser raises on malformed marked sections and on references with thousands of digits.
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.replace("<![", "<!-[")))
    parser.close()
    parser.end_text()
    return parser.nodes


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self._block = self.nodes[0]
        self._open: list[tuple[str, str]] = []
        self._depth: Counter[str] = Counter()
        self._roles: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._links = 0
        self._is_line_empty = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
                self.handle_endtag(self._block.tag)
            self.end_text()
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            self._break_line()
        if tag in _VOID_TAGS:
            return
        is_hidden, is_boilerplate = (
            _classify_attributes(dict(attrs)) if attrs else (False, False)
        )
        role = ""
        if (
            is_hidden
            or tag in _NON_CONTENT_TAGS
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        ):
            role = "unseen"
        elif tag == "a" and any(name == "href" for name, _ in attrs):
            role = "link"
            self._links += 1
        if tag in _BLOCK_TAGS:
            # By HTML convention, a nested <article> is a user comment.
            is_boilerplate |= tag in _BOILERPLATE_TAGS or (
                tag == "article" and self._depth[tag] > 0
            )
            self._block = self._add(Node(tag, self._block, is_boilerplate))
        self._open.append((tag, role))
        self._depth[tag] += 1
        self._roles[role] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
        closed_tag = None
        while self._depth[tag] and closed_tag != tag:
            closed_tag, role = self._open.pop()
            self._depth[closed_tag] -= 1
            self._roles[role] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_text()
                self._block = self._block.parent

    def handle_data(self, data: str) -> None:
        if not self._roles["unseen"]:
            self._parts.append(data)
            self._is_line_empty &= data.isspace()
            if self._roles["link"]:
                self._link_chars += len(data.strip())

    def end_text(self) -> None:
        """Flush the text buffered since the last block tag into a leaf node."""
        if text := " ".join("".join(self._parts).split()):
            counts = (
                len(text),
                min(self._link_chars, len(text)),
                self._links,
                self._links,
            )
            self._add(Node("", self._block, False, text, *counts))
        self._parts, self._link_chars, self._links = [], 0, 0

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and an empty line as a paragraph break."""
        if self._is_line_empty:
            self.end_text()
        self._parts.append(" ")
        self._is_line_empty = True

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        self._block.children.append(node)
        return node


def _classify_attributes(attributes: dict[str, str | None]) -> tuple[bool, bool]:
    """Return ``(is_hidden, is_boilerplate)`` based on an element's attributes."""
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    words = map(str.lower, _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", names)))
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    return bool(is_hidden), not _BOILERPLATE_WORDS.isdisjoint(words)
