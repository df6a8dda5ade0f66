"""Tests for graph algorithms: agreement with brute-force Python references, and iteration counts on long chains."""

import random

import numpy as np
import pytest

from reelmill.operators import graphs
from reelmill.storage.scratch import IterationCheckpointer
from tests.support import assert_rows

LINKS_SCHEMA = "node int, target int, arrived boolean"


@pytest.fixture
def iterations(monkeypatch):
    """Record the state that an algorithm checkpoints at each iteration."""
    original_advance = IterationCheckpointer.advance
    checkpoints = []

    def advance_spy(self, rows, **totals):
        checkpoints.append(rows)
        return original_advance(self, rows, **totals)

    monkeypatch.setattr(IterationCheckpointer, "advance", advance_spy)
    return checkpoints


@pytest.mark.parametrize("seed", range(2))
def test_nearest_roots_match_breadth_first_search(table, seed):
    rng = random.Random(seed)
    links = [
        (node, abs(node - rng.randrange(-2, 7)))
        for node in range(1, 80)
        for _ in range(rng.choice([1, 2, 2]))
    ]
    links += [(1, 0), (2, 0), (3, 0), (50, 0)]
    links += [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 103),
        (104, 999),
        (105, 100),
        links[0],
    ]
    distances = {0: 0}
    for hops in range(1, 80):
        distances = {
            node: hops for node, target in links if distances.get(target) == hops - 1
        } | distances
    assert len(distances) > 20
    result = graphs.find_nearest_roots(
        table(LINKS_SCHEMA, *((node, target, target == 0) for node, target in links))
    )
    assert_rows(result, [(node, 0, hops) for node, hops in distances.items() if node])


def test_long_chain_converges_within_12_iterations(table, iterations):
    cycle = [(-1, -2, False), (-2, -3, False), (-3, -1, False)]
    result = graphs.find_nearest_roots(
        table(
            LINKS_SCHEMA,
            *cycle,
            *((node, node - 1, node == 1) for node in range(1, 2001)),
        )
    )
    assert_rows(result, [(node, 0, node) for node in range(1, 2001)])
    assert len(iterations) <= 12


@pytest.mark.parametrize("ways", ["skipping", "side by side"])
def test_long_branching_chain_converges_within_60_iterations(table, iterations, ways):
    node_ids = [0, *random.Random(0).sample(range(1, 1001), 1000)]

    def get_targets(node):
        nearest = node - 1 if ways == "skipping" else (node - 1) // 2 * 2
        return {node_ids[nearest], node_ids[max(nearest - 1, 0)]}

    links = (
        (node_ids[node], target, target == 0)
        for node in range(1, 1001)
        for target in get_targets(node)
    )
    assert_rows(
        graphs.find_nearest_roots(table(LINKS_SCHEMA, *links)),
        [(node_ids[n], 0, (n + 1) // 2) for n in range(1, 1001)],
    )
    assert len(iterations) <= 60


def test_resolved_chains_are_excluded_from_later_iterations(table, monkeypatch):
    original_shorten, row_counts = graphs._shorten, []
    monkeypatch.setattr(
        graphs,
        "_shorten",
        lambda links: row_counts.append(links.count()) or original_shorten(links),
    )
    direct_links = [(node, 0, True) for node in range(1000, 3000)]
    result = graphs.find_nearest_roots(
        table(
            LINKS_SCHEMA,
            *direct_links,
            *((node, node - 1, node == 1) for node in range(1, 33)),
        )
    )
    assert_rows(
        result,
        [
            (node, 0, node if node < 33 else 1)
            for node in (*range(1, 33), *range(1000, 3000))
        ],
    )
    assert max(row_counts[1:]) <= 32


def test_connected_components_match_naive_union_find(table, iterations):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(7, 7)]
    edges += [(999, leaf) for leaf in range(500, 700)] + list(
        zip(chain, chain[1:], strict=False)
    )
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_rows(
        graphs.connected_components(table("a int, b int", *edges, *edges[:9])), expected
    )
    assert len(iterations) <= 12


def test_page_rank_matches_power_iteration(table):
    rng = random.Random(0)
    edges = {(rng.randrange(25), rng.choice([0, rng.randrange(35)])) for _ in range(90)}
    adjacency = np.zeros((40, 40))
    for source, target in edges:
        adjacency[source, target] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(40, 1 / 40)
    for _ in range(7):
        scores = 0.15 / 40 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    nodes_df = table("node int", *((node,) for node in range(40)))
    result = graphs.page_rank(
        nodes_df, table("source int, target int", *edges), iterations=7, damping=0.85
    )
    assert_rows(result, enumerate(scores.tolist()))


def test_salting_balances_hub_edges_across_partitions_and_preserves_degree(spark):
    edges_df = spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id) AS source", "id AS target"
    )
    outgoing_df, _ = graphs.partition_edges_with_salt(edges_df, tasks=10)
    pdf = outgoing_df.selectExpr(
        "node", "degree", "spark_partition_id() AS task"
    ).toPandas()
    assert len(pdf) == 30_000 and pdf.task.value_counts().max() < 4_000
    assert set(pdf.degree[pdf.node == -1]) == {10_000} and set(
        pdf.degree[pdf.node != -1]
    ) == {1}
