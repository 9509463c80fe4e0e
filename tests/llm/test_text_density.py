"""Tests for main text extraction. All pages are synthetic; some are deliberately malformed."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.text_density import extract_main_text, main_text
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_df

ARTICLE_TEXT = (
    "The river rose in the night, and by morning the mill stood in a lake. " * 3
    + "End."
)
MENU_HTML = "<ul>" + '<li><a href="/">Section name</a>' * 8 + "</ul>"
MALFORMED_HTML_FRAGMENTS = "<p> </p> <a href> </a> </link> <li> <nav> <table> </table> </b> <b> <![ <!-- &# < x".split()


@pytest.mark.parametrize(
    "html, lines",
    [
        (
            "<title>Tab</title><script>var t='</p>';</script>"
            f"<header>Site</header><nav>{MENU_HTML}</nav>"
            f'<div class="ad">Buy now</div><article><h1>Flood</h1><p><b>{ARTICLE_TEXT}<br><p>Short.</p>'
            f'<form>Subscribe</form></article><div id="readerComments"><p>{ARTICLE_TEXT * 3}</div>'
            "<footer>&copy; Site",
            ["Flood", ARTICLE_TEXT, "Short."],
        ),
        (
            f'<div>{MENU_HTML}</div><div><div><h2>Flood</h2><p>{ARTICLE_TEXT}<p>See <a href="/">this</a>.</div>'
            f'<div>More: <a href="/">one story</a> <a href="/">another story</a></div></div>',
            ["Flood", ARTICLE_TEXT, "See this."],
        ),
        (
            f"<article><h1>Flood</h1><section><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</section>"
            f"<section><p>Brief.</section>{MENU_HTML}<article>{ARTICLE_TEXT * 4}</article></article>",
            ["Flood", ARTICLE_TEXT, ARTICLE_TEXT, "Brief."],
        ),
        (
            f"<div><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div>{MENU_HTML}<div><p>{ARTICLE_TEXT}</div></div>",
            [ARTICLE_TEXT] * 3,
        ),
        (
            '<form class="has-sidebar"><main><p>a &amp;amp; b&#33;\n  c<i>d</i><p hidden>x</p>'
            "<table><tr><td>1<td>2<tr><td>3</table></main></form>",
            ["a &amp; b! cd", "1", "2", "3"],
        ),
        (
            f"<div>We use biscuits.</div><div>{MENU_HTML}</div>"
            f"<div><h1>Flood</h1><div>{f'<p>{ARTICLE_TEXT}' * 4}"
            f"</div><div><p>Last. {ARTICLE_TEXT}</div><div>{f'<div><p>Reader<p>{ARTICLE_TEXT}</div>' * 3}"
            "</div></div><div><p>All of this site belongs to its makers.</div>",
            ["Flood", *[ARTICLE_TEXT] * 4, f"Last. {ARTICLE_TEXT}"],
        ),
        (
            '<table><tr><td><a href="/">Home</a> | <a href="/">News</a>'
            f"<td>{ARTICLE_TEXT}<br><br>One<br>line<tr><td>Site</table>",
            [ARTICLE_TEXT, "One line"],
        ),
        (
            f"<div><nav>{MENU_HTML}</nav><article><header><h1>A</h1>By me</header>B",
            ["A", "B"],
        ),
        (f"just text<![x]> &#{'9' * 5000};", ["just text \ufffd"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"<article>{f'<p>{ARTICLE_TEXT}' * 2000}", [ARTICLE_TEXT] * 2000),
        (f"<nav>{MENU_HTML}</nav><!-- nothing -->", []),
    ],
    ids="marked unmarked sections apart inline column table tiny bare deep long none".split(),
)
def test_extracts_article_without_boilerplate(html, lines):
    assert main_text(html) == "\n".join(lines)


@settings(deadline=None)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip() for line in main_text(" ".join(fragments)).split("\n")
    )


def test_returns_non_null_text_for_every_row(spark):
    rows = [(1, None), (2, ""), (None, "<p>x"), (None, "<p>x")]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, html string", rows), "text"
    )
    actual_df = extract_main_text(pages_df).select("page_id", "text")
    assert_rows_equal(actual_df, (1, ""), (2, ""), (None, "x"), (None, "x"))
    assert_rows_equal(extract_main_text(pages_df.limit(0)))
