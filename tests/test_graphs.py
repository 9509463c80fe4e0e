from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from millrace.operators import graphs
from millrace.plans.links import linked_customer_groups
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def passes(monkeypatch):
    """Record the intermediate DataFrames that a graph algorithm materializes."""
    materialized_dfs = []
    original_materialize = graphs.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return materialized_dfs


def find_connected_components_bfs(edges):
    links_by_member = defaultdict(set)
    members_by_link = defaultdict(set)
    for member, link in edges:
        links_by_member[member].add(link)
        members_by_link[link].add(member)
    while links_by_member:
        component, frontier = set(), {next(iter(links_by_member))}
        while frontier:
            component |= frontier
            links = {
                link for member in frontier for link in links_by_member.pop(member)
            }
            frontier = {
                neighbor for link in links for neighbor in members_by_link[link]
            } - component
        yield from ((member, min(component), len(component)) for member in component)


def test_linked_customer_groups_match_bfs_components(spark, data_dir):
    edges = [
        (row["customer_id"], row["sale_id"])
        for row in pq.read_table(f"{data_dir}/bronze_changes.parquet").to_pylist()
        if row["cdc_op"] in ("c", "u") and row["sale_id"]
        if re.fullmatch("C[0-9]+", row["customer_id"] or "")
        and row["customer_id"] != "C0000000"
    ]
    assert_rows_equal(
        linked_customer_groups(spark, data_dir), *find_connected_components_bfs(edges)
    )


def test_linked_groups_converges_quickly_on_long_paths_and_hub(spark, passes):
    shuffled = Random(0).sample(range(1000, 1500), 500)
    paths = [list(range(500)), shuffled]
    edges = [
        (path[i + offset], f"{path[i]}")
        for path in paths
        for i in range(499)
        for offset in (0, 1)
    ]
    edges += [(member, "hub") for member in range(2000, 2700)] + [(9999, "alone")]
    edges_df = create_df(spark, "member int, link string", edges)
    assert_rows_equal(
        graphs.linked_groups(edges_df, "member", "link"),
        *find_connected_components_bfs(edges),
    )
    assert len(passes) <= 12


def test_long_rename_chain_resolves_in_logarithmic_iterations(spark, passes):
    renames = [(n, n + 1, n, 0) for n in range(200)]
    renames_df = create_df(
        spark, "old_key int, new_key int, seq bigint, file_no bigint", renames
    )
    assert_rows_equal(
        graphs.resolve_renames(renames_df),
        *((n, 200, 200 - n, 199) for n in range(200)),
    )
    assert len(passes) <= 10


def test_resolve_renames_follows_only_later_renames(spark):
    renames = [("a", "b", 1, 0), ("b", "a", 2, 0), ("x", "y", 5, 0), ("y", "z", 5, 0)]
    renames += [("p", "lost", 1, 0), ("p", "q", 2, 1), ("p", "copy", 2, 2)]
    renames_df = create_df(
        spark, "old_key string, new_key string, seq bigint, file_no bigint", renames
    )
    assert_rows_equal(
        graphs.resolve_renames(renames_df),
        ("a", "a", 2, 2),
        ("b", "a", 1, 2),
        ("x", "y", 1, 5),
        ("y", "z", 1, 5),
        ("p", "q", 1, 2),
    )
