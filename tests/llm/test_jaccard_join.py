from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import jaccard_join, queries, voronoi
from millrace.llm.components import find_component_roots
from millrace.llm.jaccard_join import jaccard_components, jaccard_pairs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    connected_component_labels,
    random_words,
    collect_records,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_row_multiset, create_df, run_sql


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(
    shingles_by_id: dict[int, frozenset],
) -> set[tuple[int, int]]:
    return {
        (high, low)
        for (low, left), (high, right) in combinations(
            sorted(shingles_by_id.items()), 2
        )
        if (overlap := len(left & right))
        and 4 * overlap >= 3 * (len(left) + len(right) - overlap)
    }


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(7)
    base_doc = random_words(1, 80)
    word_stream = random_words(2, 400)
    shared_prefix = random_words(3, 30)
    long_doc = random_words(4, 20_000)
    variants = [
        [w if rng.random() > 0.02 else f"x{n % 5}" for w in base_doc] for n in range(40)
    ]
    sliding_windows = [
        word_stream[start : start + 60] for start in range(0, 300, 6) if start != 150
    ]
    boilerplate = [shared_prefix + random_words(10 + n, n) for n in range(14)]
    # The first two match exactly at the Jaccard threshold; the third falls below it with either.
    boundary_cases = [random_words(5, 16), random_words(5, 13), random_words(5, 21)]
    word_lists = [
        *variants,
        *sliding_windows,
        *boilerplate,
        *boundary_cases,
        long_doc,
        long_doc[100:],
        *[random_words(6, 20)] * 30,
    ]
    short_texts = [
        "One\tTWO",
        "one two ",
        "one two three",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    return [
        *map(" ".join, word_lists),
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("connect_only", [False, True])
@pytest.mark.parametrize("seed", range(6))
def test_region_partitioning_preserves_pairs_and_components(seed, connect_only):
    rng = random.Random(seed)
    starts = [rng.randrange(1 + 40 * seed) for _ in range(120)]
    shingle_sets = [
        frozenset(n for n in range(start, start + 30) if rng.random() > 0.1)
        for start in starts
    ]
    columns = {
        "doc_id": range(120),
        "size": map(len, shingle_sets),
        "shingles": map(list, shingle_sets),
    }
    table = pa.table({name: list(values) for name, values in columns.items()})
    region = voronoi.Region.of(table.append_column("settled", [[False] * 120]))
    actual = np.hstack(
        list(voronoi.join(region, voronoi.MatchRule(Fraction(3, 4), connect_only, 4)))
    )
    actual = set(zip(actual.max(0), actual.min(0)))
    expected = brute_force_similar_pairs(dict(enumerate(shingle_sets)))
    assert actual <= expected and (connect_only or actual == expected)
    assert connected_component_labels(range(120), actual) == connected_component_labels(
        range(120), expected
    )


def test_components_match_brute_force_when_regions_span_multiple_tasks(spark, texts):
    shingles_by_id = dict(enumerate(map(shingle_set, texts)))
    roots = connected_component_labels(
        shingles_by_id, brute_force_similar_pairs(shingles_by_id)
    )
    docs_df = create_documents_df(spark, texts)
    docs_df = docs_df.union(docs_df.filter("doc_id % 9 = 0")).replace(
        len(texts) - 1, None, "doc_id"
    )
    docs_df = with_conflicting_columns(docs_df, "size", "shingles", "region")
    actual_df = jaccard_components(docs_df, pivots=6, slice_shingles=3500)
    assert_rows_equal(
        actual_df,
        *((n, len(shingles_by_id[n]), roots[n]) for n in range(len(texts) - 1)),
    )


def test_pairs_match_brute_force_when_regions_span_multiple_tasks(spark, texts):
    shingles_by_id = dict(enumerate(map(shingle_set, texts)))
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingles_by_id.items())
    }
    exact_duplicates = [
        (n, canonical_ids[shingles], True)
        for n, shingles in shingles_by_id.items()
        if shingles and canonical_ids[shingles] < n
    ]
    similar_pairs = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}
    )
    actual_df = jaccard_pairs(
        create_documents_df(spark, texts), pivots=6, slice_shingles=4500
    )
    assert_rows_equal(
        actual_df, *exact_duplicates, *((*pair, False) for pair in similar_pairs)
    )


def test_incidental_phrase_overlap_does_not_inflate_regions(spark, monkeypatch):
    # Synthetic near-duplicate pairs. One document in each shares a phrase with the next pair.
    word_lists = []
    for n in range(60):
        body = [f"w{n}.{pos}" for pos in range(120)]
        word_lists += [
            body,
            [*body, *(f"p{m}.{pos}" for m in (n, n + 1) for pos in range(16))],
        ]
    original_join = jaccard_join._join_in_tiles
    region_sizes = []

    def spy_on_join(members_df, rule):
        region_sizes.extend(
            row["count"] for row in members_df.groupBy("region").count().collect()
        )
        return original_join(members_df, rule)

    monkeypatch.setattr(jaccard_join, "_join_in_tiles", spy_on_join)
    actual_df = jaccard_components(
        create_documents_df(spark, list(map(" ".join, word_lists)))
    )
    assert_rows_equal(
        actual_df,
        *((n, len(words) - 4, n - n % 2) for n, words in enumerate(word_lists)),
    )
    assert max(region_sizes) <= 3


@pytest.mark.parametrize("threshold", [0.3, 0.75])
def test_finds_all_cross_region_pairs_for_sets_of_unequal_size(spark, threshold):
    rng = random.Random(9)
    token_sets = list(
        {frozenset(rng.sample(range(16), rng.randint(1, 12))) for _ in range(150)}
    )
    docs_df = create_documents_df(
        spark, [" ".join(map(str, tokens)) for tokens in token_sets]
    )
    expected_pairs = (
        (high, low, False)
        for (low, left), (high, right) in combinations(enumerate(token_sets), 2)
        if len(left & right) >= Fraction(str(threshold)) * len(left | right)
    )
    assert_rows_equal(jaccard_pairs(docs_df, threshold, width=1), *expected_pairs)


def test_resolves_component_root_of_long_path_across_partitions(spark):
    nodes = random.Random(8).sample(range(-50, 50), 60)
    edges_df = create_df(
        spark, "high long, low long", zip(nodes, nodes[1:])
    ).repartition(3)
    root = min(nodes)
    assert_rows_equal(
        find_component_roots(edges_df, 20),
        *((node, root) for node in nodes if node != root),
    )


def test_empty_input_returns_no_components(spark):
    assert not collect_records(jaccard_components(create_documents_df(spark, [])))


def test_jaccard_near_duplicates_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.JACCARD_NEAR_DUPLICATES_SQL)
    assert to_row_multiset(
        queries.jaccard_near_duplicates(spark, sample_dir)
    ) == to_row_multiset(expected)
