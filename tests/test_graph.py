"""Tests for graph operators on worst-case topologies: long paths, cycles and large stars."""

from itertools import pairwise
from random import Random

from coachyard.operators.graph import (
    connected_components,
    shortest_path_lengths,
    resolve_chains,
)
from coachyard.operators.literals import create_literal_df
from tests.support import to_multiset, to_tuples


def test_resolves_long_chains_and_detects_cycles(spark):
    chain = list(pairwise(range(301)))
    cycles = [*pairwise([1000, 1001, 1000]), *pairwise([*range(2000, 2040), 2024])]
    edges_df = create_literal_df(
        spark, "node bigint, target bigint", [*chain, (-1, 150), *cycles]
    )
    paths_df = resolve_chains(edges_df.selectExpr("*", "0.25 AS cost"))
    hops = {node: 300 - node for node, _ in chain} | {-1: 151}
    assert to_multiset(paths_df.where("ends")) == {
        (n, 300, h, h / 4, True): 1 for n, h in hops.items()
    }
    assert to_multiset(paths_df.where("NOT ends").select("node")) == {
        (node,): 1 for node, _ in cycles
    }


def test_connected_components_handle_long_paths_and_large_stars(either):
    rng = Random(4)
    path = rng.sample(range(100), 100)
    star = [(5000, leaf) for leaf in range(4000, 4300)]
    edges = [*pairwise(path), *star, (7000, 7001), (7001, 7000), (9, 9), (None, 1)]
    result_df = connected_components(
        create_literal_df(either, "a bigint, b bigint", edges)
    )
    groups = [path, [5000, *range(4000, 4300)], [7000, 7001]]
    assert to_multiset(result_df) == {
        (node, min(group)): 1 for group in groups for node in group
    }


def test_shortest_path_lengths_match_breadth_first_search(spark):
    edges = [*pairwise([*range(40), 10]), (3, 20), (3, 20), (25, 5), (7, 7), (None, 1)]
    expected = []
    for origin in range(40):
        seen, frontier, hops = {origin}, {origin}, 0
        while frontier := {dst for src, dst in edges if src in frontier} - seen:
            seen, hops = seen | frontier, hops + 1
            expected += [(origin, destination, hops) for destination in frontier]
    result_df = shortest_path_lengths(
        create_literal_df(spark, "origin bigint, destination bigint", edges)
    )
    assert sorted(to_tuples(result_df)) == sorted(expected)
