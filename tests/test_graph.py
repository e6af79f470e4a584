"""Tests of the graph algorithms against reference implementations, on graphs small enough to solve directly."""

from __future__ import annotations

import itertools
import random

import pytest

from alongside.graph import components, cores
from alongside.graph.communities import find_communities
from alongside.graph.components import connected_components
from alongside.graph.cores import core_numbers, count_triangles
from alongside.graph.pagerank import pagerank
from alongside.graph.reach import trace_contacts
from alongside.session import setting
from tests.definitions import (
    reference_connected_components,
    reference_core_numbers,
    reference_louvain,
    reference_modularity,
    reference_pagerank,
    reference_triangle_counts,
)
from tests.support import make_timestamp, make_df, collect_sorted_tuples

EDGES_SCHEMA = "source long, target long, weight long"


@pytest.fixture(scope="module")
def edges():
    """Build weighted edges for eight sparsely linked 12-node clusters, a star with a path attached, and an isolated pair."""
    rng = random.Random(13)
    pairs = [
        (a, b)
        for a, b in itertools.combinations(range(96), 2)
        if rng.random() < (0.45 if a // 12 == b // 12 else 0.008)
    ]
    pairs += (
        [(100, leaf) for leaf in range(101, 140)]
        + list(itertools.pairwise(range(139, 146)))
        + [(200, 201)]
    )
    return [(a, b, rng.randint(1, 5)) for a, b in pairs]


def test_finds_components_spanning_multiple_partitions(spark, edges):
    pairs = (
        [(f"ñ{a}", f"ñ{b}") for a, b, _ in edges]
        + [(f"p{n:03d}", f"p{n + 1:03d}") for n in range(300)]
        + [("", "")]
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = collect_sorted_tuples(
            connected_components(
                make_df(spark, pairs, "source string, target string"), edges_per_task=40
            )
        )
    assert actual == sorted(reference_connected_components(pairs).items())


def test_each_contraction_level_shrinks_chain_of_ascending_ids(spark, monkeypatch):
    edge_counts = []
    original_clusters = components._clusters
    monkeypatch.setattr(
        components,
        "_clusters",
        lambda df, seed: edge_counts.append(df.count()) or original_clusters(df, seed),
    )
    chain = spark.range(0, 20_000, 1, 200).selectExpr(
        "id AS source", "id + 1 AS target"
    )
    assert collect_sorted_tuples(
        connected_components(chain, edges_per_task=2000).groupBy("component").count()
    ) == [(0, 20_001)]
    assert len(edge_counts) > 2 and all(
        after < 0.6 * before for before, after in itertools.pairwise(edge_counts)
    )


def test_core_numbers_converge_quickly_on_long_path_and_skip_unaffected_nodes(
    spark, monkeypatch
):
    arc_counts, original_h_index = [], cores._h_index
    monkeypatch.setattr(
        cores,
        "_h_index",
        lambda arcs, bounds: arc_counts.append(arcs.count())
        or original_h_index(arcs, bounds),
    )
    pairs = [
        (a, b, 1)
        for a, b in [
            *itertools.combinations(range(20), 2),
            *itertools.pairwise(range(19, 600)),
        ]
    ]
    assert dict(
        collect_sorted_tuples(core_numbers(make_df(spark, pairs, EDGES_SCHEMA)))
    ) == {n: 19 if n < 20 else 1 for n in range(600)}
    assert len(arc_counts) <= 5 and arc_counts[2] < 10


def test_pagerank_matches_reference(spark, edges):
    scores = dict(
        collect_sorted_tuples(
            pagerank(make_df(spark, edges, EDGES_SCHEMA)), "node", "score"
        )
    )
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-3)


def test_core_numbers_match_reference(spark, edges):
    assert dict(
        collect_sorted_tuples(core_numbers(make_df(spark, edges, EDGES_SCHEMA)))
    ) == reference_core_numbers(edges)


def test_triangle_counts_match_reference(spark, edges):
    assert collect_sorted_tuples(
        count_triangles(make_df(spark, edges, EDGES_SCHEMA))
    ) == [row for row in reference_triangle_counts(edges).items() if row[1]]


def test_communities_approach_louvain_modularity_and_are_deterministic(spark, edges):
    labels = dict(
        collect_sorted_tuples(find_communities(make_df(spark, edges, EDGES_SCHEMA)))
    )
    assert (
        reference_modularity(edges, labels)
        >= reference_modularity(edges, reference_louvain(edges)) - 0.03
    )
    assert all(
        label == min(node for node in labels if labels[node] == label)
        for label in labels.values()
    )
    component_by_node = reference_connected_components(edges)
    assert all(
        component_by_node[node] == component_by_node[label]
        for node, label in labels.items()
    )
    assert (
        dict(
            collect_sorted_tuples(
                find_communities(
                    make_df(spark, edges[::-1], EDGES_SCHEMA).repartition(3)
                )
            )
        )
        == labels
    )


def test_trace_contacts_follows_only_time_ordered_paths(spark):
    encounters = [
        ("origin", "a", 0, 2),
        ("b", "a", 2, 3),
        ("b", "c", 4, 5),
        ("c", "origin", 20, 21),
        ("c", "d", 6, 7),
        ("a", "too early", 1, 9),
        ("d", "other origin", 8, 9),
    ]
    rows = [
        (a, b, make_timestamp(hours=start), make_timestamp(hours=end))
        for a, b, start, end in encounters
    ]
    contacts = make_df(
        spark,
        rows,
        "source string, target string, start_time timestamp, end_time timestamp",
    )
    origins = make_df(
        spark, [("origin",), ("origin",), ("other origin",)], "node string"
    )
    assert collect_sorted_tuples(trace_contacts(contacts, origins)) == [
        ("a", make_timestamp(hours=2), 1),
        ("b", make_timestamp(hours=3), 2),
        ("c", make_timestamp(hours=5), 1),
        ("d", make_timestamp(hours=7), 1),
    ]
    assert trace_contacts(contacts, origins.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "algorithm",
    [connected_components, pagerank, core_numbers, count_triangles, find_communities],
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert algorithm(make_df(spark, [], EDGES_SCHEMA)).isEmpty()


@pytest.mark.parametrize("edges_per_task", [4, 100])
def test_list_components_gives_same_result_in_single_task_and_by_contraction(
    spark, stored_plans, edges_per_task
):
    graphs = {
        1: ["cb", "ab", "ab", "aa", "de", "xy", "yé", "éz"],
        2: ["ab", "cd", "de"],
        3: ["ab"],
    }
    rows = [
        (instant, *endpoints, 2)
        for instant, edge_list in graphs.items()
        for endpoints in edge_list
    ]
    edges = make_df(
        spark, rows, "instant int, source string, target string, weight int"
    )
    actual = components.list_components(edges, "instant", 3, edges_per_task)
    assert collect_sorted_tuples(actual) == [
        (1, list("abc"), 8),
        (1, list("xyzé"), 6),
        (2, list("cde"), 4),
    ]
    assert any("hashpartitioning(source" in plan for plan in stored_plans) == (
        edges_per_task == 4
    )
