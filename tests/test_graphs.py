"""Test graph algorithms against reference implementations on cycles, hubs and long chains."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from skytally.catalog import jobs
from skytally.operators.graph.betweenness import betweenness
from skytally.operators.graph.communities import modularity_communities
from skytally.operators.graph.components import connected_components
from skytally.operators.graph.cores import core_numbers
from skytally.operators.graph.pagerank import pagerank
from skytally.operators.graph.paths import shortest_paths
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.schema import DESTINATION, ORIGIN, PAID_PASSENGERS, YEAR
from skytally.session import make_scratch_path
from tests.support import graphs
from tests.support.compare import assert_same_rows, sql_rows
from tests.support.frames import executed_plans, frame


def random_graph(seed: int, nodes: int = 14, links: int = 40) -> dict[tuple, int]:
    """Generate a hub-and-spoke graph with dangling nodes, plus a disconnected directed 3-cycle."""
    rng = random.Random(seed)
    pairs = (
        [f"N{int(nodes * rng.random() ** 2):03}" for _ in "ab"] for _ in range(links)
    )
    weights = {(src, dst): rng.randint(1, 50) for src, dst in pairs if src != dst}
    return weights | {("X", "Y"): 1, ("Y", "Z"): 2, ("Z", "X"): 3}


GRAPHS = {year: random_graph(year) for year in (1, 2)}


@pytest.fixture(scope="module")
def links(spark):
    rows = [
        (year, *edge, float(w))
        for year, graph in GRAPHS.items()
        for edge, w in graph.items()
    ]
    return frame(spark, rows, "year bigint, src string, dst string, weight double")


def weighted_links(spark, weights: dict[tuple, int]):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    return frame(spark, rows, "src string, dst string, weight bigint")


def passengers_by_link(data_dir: str, key_fn) -> dict:
    totals = Counter()
    for row in sql_rows("routed_flights", data_dir):
        if row[ORIGIN] != row[DESTINATION]:
            totals[key_fn(row[YEAR], row[ORIGIN], row[DESTINATION])] += (
                row[PAID_PASSENGERS] or 0
            )
    return dict(+totals)


def test_pagerank_on_cycles_with_split_hubs(links, split_hubs, nothing_is_small):
    expected = [
        (year, *row) for year in GRAPHS for row in graphs.pagerank(GRAPHS[year]).items()
    ]
    assert_same_rows(pagerank(links, ["year"]), expected)


def test_airport_pagerank_matches_reference_per_year(spark, awkward_dir):
    graphs_by_year = defaultdict(dict)
    for (year, *edge), passengers in passengers_by_link(
        awkward_dir, lambda *key: key
    ).items():
        graphs_by_year[year][tuple(edge)] = passengers
    expected = [
        (year, *row)
        for year in graphs_by_year
        for row in graphs.pagerank(graphs_by_year[year]).items()
    ]
    assert_same_rows(jobs()["airport_pagerank"](spark, awkward_dir), expected)


def test_shortest_paths(spark, links, split_hubs):
    sources = checkpoint_with_metrics(
        frame(spark, [(1, "N000"), (2, "Y")], "year bigint, start string")
    )
    expected = [
        (year, node, length if length < math.inf else None)
        for year, start in sources.frame.collect()
        for (source, node), length in graphs.shortest_path_lengths(GRAPHS[year]).items()
        if source == start
    ]
    assert_same_rows(
        shortest_paths(checkpoint_with_metrics(links), sources, ["year"], ["weight"]),
        expected,
    )


def test_values_propagate_along_long_chain_and_only_final_state_is_retained(
    spark, monkeypatch
):
    # Use an isolated directory because other applications may be writing to the shared one.
    scratch_dir = make_scratch_path(spark, "chain")
    monkeypatch.setattr("skytally.session.shared_folder", lambda _: scratch_dir)
    cycle = {("C40", "R1"): 1, ("R1", "R2"): 1, ("R2", "C40"): 1}
    graph = {(f"C{n:02}", f"C{n + 1:02}"): 1 for n in range(40)} | cycle
    edges_df = weighted_links(spark, graph)
    sources = checkpoint_with_metrics(frame(spark, [("C00",)], "start string"))
    lengths = [
        (dst, length)
        for (src, dst), length in graphs.shortest_path_lengths(graph).items()
        if src == "C00"
    ]
    assert_same_rows(
        shortest_paths(checkpoint_with_metrics(edges_df), sources, [], ["weight"]),
        lengths,
    )
    assert_same_rows(core_numbers(edges_df, []), graphs.cores(graph))
    assert len(list(Path(urlparse(scratch_dir).path).glob("skytally/state-*"))) == 2


def test_core_numbers(links, split_hubs, nothing_is_small):
    expected = [
        (year, *row) for year, graph in GRAPHS.items() for row in graphs.cores(graph)
    ]
    assert_same_rows(core_numbers(links, ["year"]), expected)


def test_network_core_matches_reference_per_year(spark, awkward_dir):
    edges_by_year = defaultdict(set)
    for row in sql_rows("flown_links", awkward_dir):
        edges_by_year[row[YEAR]].add((row["a"], row["b"]))
    expected = [
        (year, *row)
        for year in edges_by_year
        for row in graphs.cores(edges_by_year[year])
    ]
    assert_same_rows(jobs()["network_core"](spark, awkward_dir), expected)


def test_connected_components_on_long_chain_star_and_isolated_node(spark, either_size):
    chain = [(f"C{n:03}", f"C{n + 1:03}") for n in range(200)]
    star = [(f"S{n:03}", "S999") for n in range(40)]
    edges_df = frame(
        spark, [*chain, *star, *star, ("L", "L")], "src string, dst string"
    )
    expected = [(f"C{n:03}", "C000", 201) for n in range(201)]
    expected += [(f"S{n:03}", "S000", 41) for n in [*range(40), 999]] + [("L", "L", 1)]
    assert_same_rows(connected_components(edges_df, []), expected)


def test_betweenness_is_exact_when_batches_cover_all_nodes(spark, either_size):
    leaf_edges = [("X", "L1"), ("X", "L2"), ("P", "Q"), ("S", "T"), ("S", "U")]
    graph = GRAPHS[1] | dict.fromkeys(leaf_edges, 1)
    actual = betweenness(weighted_links(spark, graph), 0.02, batch_rows=800)
    assert_same_rows(actual, graphs.betweenness(graph))


def test_betweenness_is_exact_across_multiple_batches_lanes_and_blocks(spark):
    graph = random_graph(4, nodes=260, links=700) | {
        ("N000", f"N{n:03}"): 1 for n in range(1, 280)
    }
    actual = betweenness(
        weighted_links(spark, graph), 0.02, batch_rows=60_000, block_nodes=90
    )
    assert_same_rows(actual, graphs.betweenness(graph))


def test_betweenness_does_not_broadcast_per_bfs_level(spark):
    num_levels = 6
    cycle = {
        (f"R{n}", f"R{(n + 1) % (2 * num_levels)}"): 1 for n in range(2 * num_levels)
    }
    with executed_plans(spark) as plans:
        actual = betweenness(weighted_links(spark, cycle), 0.02)
    assert sum("BroadcastExchange" in plan for plan in plans) < num_levels
    assert_same_rows(actual, graphs.betweenness(cycle))


def test_betweenness_of_empty_graph_returns_no_rows(spark):
    assert betweenness(weighted_links(spark, {}), 0.02).collect() == []


def test_betweenness_of_two_airports_is_zero(spark):
    edges_df = frame(spark, [("A", "B")], "src string, dst string")
    assert_same_rows(betweenness(edges_df, 0.02), [("A", 1, 0.0), ("B", 1, 0.0)])


def test_sampled_betweenness_is_within_error_bound(spark):
    graph = random_graph(3, nodes=500, links=700) | {
        ("N000", f"N{n:03}"): 1 for n in range(1, 500)
    }
    actual = betweenness(weighted_links(spark, graph), 0.02, first_searches=40).drop(
        "neighbours"
    )
    actual = dict(actual.collect())
    errors = [abs(actual[node] - exact) for node, _, exact in graphs.betweenness(graph)]
    assert 1e-6 < max(errors) <= 0.02


def test_airport_betweenness(spark, awkward_dir):
    edges = {(row["a"], row["b"]) for row in sql_rows("flown_links", awkward_dir)}
    assert_same_rows(
        jobs()["airport_betweenness"](spark, awkward_dir), graphs.betweenness(edges)
    )


def test_airport_communities_outperform_official_regions(spark, sample_dir):
    weights = passengers_by_link(
        sample_dir, lambda _, *endpoints: tuple(sorted(endpoints))
    )
    regions = {
        row["sigla"]: row["regiao"] for row in sql_rows("airport_dimension", sample_dir)
    }
    rows = jobs()["airport_communities"](spark, sample_dir).collect()
    graphs.assert_good_communities(
        weights, {row.airport: row.community for row in rows}, regions
    )
    for row in rows:
        assert row.strength == sum(
            weight for edge, weight in weights.items() if row.airport in edge
        )


def test_communities_fall_back_to_better_baseline_groups(spark):
    # Greedy merging contracts the high-weight bridge first, so it cannot recover the two cliques.
    baseline = {f"{clique}{index}": clique for clique in "ab" for index in range(4)} | {
        "c0": "a",
        "c1": "a",
    }
    weights = {(a, b): 10 for a in baseline for b in baseline if a < b and a[0] == b[0]}
    weights["a0", "b0"] = 20
    edges_df = weighted_links(spark, weights)
    actual = modularity_communities(
        edges_df, frame(spark, baseline.items(), "node string, group string")
    )
    communities = {row.node: row.community for row in actual.collect()}
    assert communities == {node: f"{node[0]}0" for node in baseline}
    graphs.assert_good_communities(weights, communities, baseline)
