"""Tests for URL rules and template classification. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from millrace.llm import queries
from millrace.llm.urls import TreeSettings, apply_rules, classify_by_template
from tests.llm.support import collect_records, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

# Maps each URL to its expected (host, path, rule, verdict).
URL_RULE_CASES = {
    "http://A.Example.ORG/es/1?x#y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://plain.org?q=/es/": ("plain.org", "", None, "allow"),
    "x://com/de/a://b/\n": ("com", "/de/a://b/\n", "com/de/", "block"),
    "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
    "http://free-bets.net/en/2": ("free-bets.net", "/en/2", None, "block"),
    "http://É.org:80/": ("É.org:80", "/", None, "allow"),
    "http://long.net/"
    + "a" * 100_000: ("long.net", "/" + "a" * 100_000, None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize(
    "urls", [[], [*URL_RULE_CASES, *URL_RULE_CASES]], ids=["empty", "odd"]
)
def test_longest_matching_rule_takes_precedence(spark, tmp_path, urls):
    pages_df = create_df(spark, "page_id long, url string", enumerate(urls))
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    actual_df = queries.url_verdicts(spark, str(tmp_path)).drop("template", "purity")
    assert_rows_equal(
        actual_df,
        *((page_id, *URL_RULE_CASES[url]) for page_id, url in enumerate(urls)),
    )


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    slugs = [first + second for first in "ghijk" for second in "mnop"]
    path_labels = [(f"news/{n}", False) for n in range(40)] + [("news/77", None)]
    path_labels += [
        (f"{segment}/{slug}", True) for segment in ("search", "tag") for slug in slugs
    ]
    path_labels += [
        ("tag/unseen", None),
        ("", None),
        ("f/0123456789abcdef0123/deep/er", None),
    ]
    pages = [(f"http://site.net/{path}", label) for path, label in path_labels]
    pages = create_df(
        spark, "url string, spam boolean", [*pages, ("http://other.net/tag/gm", None)]
    )
    rule_verdicts_df = apply_rules(
        with_conflicting_columns(pages, "host", "shape", "template", "verdict"), []
    )
    classified_rows = collect_records(
        classify_by_template(rule_verdicts_df, col("spam"), TreeSettings(max_depth=2))
    )
    assert len(classified_rows) == len(path_labels) + 1 and {
        row["shape"] for row in classified_rows
    } == {"clash"}
    unlabelled_rows = [row for row in classified_rows if row["spam"] is None]
    assert {
        row["url"]: (row["template"], row["verdict"]) for row in unlabelled_rows
    } == {
        "http://site.net/news/77": ("site.net/news/{n}", "allow"),
        "http://site.net/tag/unseen": ("site.net/{search..tag}/*", "block"),
        "http://site.net/": ("site.net", "allow"),
        "http://site.net/f/0123456789abcdef0123/deep/er": ("site.net/*/*/*", "allow"),
        "http://other.net/tag/gm": ("other.net/*/*", "allow"),
    }
    [purity] = {row["purity"] for row in classified_rows if row["verdict"] == "block"}
    assert purity == pytest.approx((40 + 0.5 / 41) / 41)
