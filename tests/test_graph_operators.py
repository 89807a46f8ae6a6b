"""Test graph and clustering operators against brute-force results and synthetic data with known structure."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from lakewright.errors import ConvergenceError
from lakewright.operators import cooccurrence
from lakewright.operators.clustering import assign_clusters
from lakewright.operators.communities import bipartite_communities
from lakewright.operators.components import connected_components, merge_overlapping
from lakewright.operators.cooccurrence import top_cooccurring_items
from lakewright.operators.graphs import (
    symmetrize_edges,
    breadth_first_search,
    personalized_pagerank,
)
from tests.support import to_sorted_tuples

_random = random.Random(11)
_chain = _random.sample(range(1000, 1200), 200)

# A long chain in random order, a hub with a third of all edges, and sparse random edges.
EDGES = sorted(
    {*itertools.pairwise(_chain), *((2500, 2000 + n) for n in range(170))}
    | {tuple(sorted(_random.sample(range(300), 2))) for _ in range(140)}
)
NEIGHBOURS = defaultdict(set)
for _one, _other in EDGES:
    NEIGHBOURS[_one].add(_other)
    NEIGHBOURS[_other].add(_one)


def hop_distances(origin: int) -> dict[int, int]:
    hops, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbour in NEIGHBOURS.get(node, set()) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame(EDGES, "node int, neighbour int")


@pytest.mark.parametrize("links_per_task", [0, 50, 10_000])
def test_connected_components_are_labelled_by_min_node_id(links, links_per_task):
    result_df = connected_components(links, len(EDGES), links_per_task)
    assert to_sorted_tuples(result_df) == [
        (node, min(hop_distances(node))) for node in sorted(NEIGHBOURS)
    ]


def test_connected_components_without_broadcast_joins(links, as_if_large):
    result_df = connected_components(links, len(EDGES), links_per_task=200)
    assert to_sorted_tuples(result_df) == [
        (node, min(hop_distances(node))) for node in sorted(NEIGHBOURS)
    ]


def test_connected_components_raises_when_not_converged(links):
    with pytest.raises(ConvergenceError):
        connected_components(links, len(EDGES), links_per_task=0, max_passes=1)


def test_merges_overlapping_groups_and_preserves_singletons(spark):
    groups_df = spark.createDataFrame(
        [([1, 5],), ([2, 5, 6],), ([0, 6],), ([3, 4],), ([3, 4],)],
        "members array<bigint>",
    )
    result_df = merge_overlapping(spark.range(8).toDF("node"), groups_df)
    assert to_sorted_tuples(result_df) == list(enumerate([0, 0, 0, 3, 3, 0, 0, 7]))


def test_bfs_returns_shortest_distance_and_breaks_ties_by_min_origin(
    spark, links, as_if_large
):
    origins = [_chain[10], _chain[14], 2001, 2002, 5, 9999]
    result_df = breadth_first_search(
        symmetrize_edges(links),
        spark.createDataFrame([(node,) for node in origins * 2], "node int"),
        3,
    )
    candidates = defaultdict(list)
    for origin in origins:
        for node, hops in hop_distances(origin).items():
            candidates[node].append((hops, origin))
    expected = [
        (node, *min(candidates[node]))
        for node in sorted(candidates)
        if min(candidates[node])[0] <= 3
    ]
    assert to_sorted_tuples(result_df.select("node", "hops", "origin")) == expected


def test_pagerank_matches_power_iteration(spark, links):
    origins = [_chain[3], 2001]
    restart_probs = {node: (node in origins) / len(origins) for node in NEIGHBOURS}
    scores = restart_probs
    for _ in range(6):
        scores = {
            node: 0.3 * restart_probs[node]
            + 0.7 * sum(scores[src] / len(NEIGHBOURS[src]) for src in neighbours)
            for node, neighbours in NEIGHBOURS.items()
        }
    result_df = personalized_pagerank(
        symmetrize_edges(links),
        spark.createDataFrame([(n,) for n in origins * 2], "node int"),
        6,
        0.3,
    )
    assert dict(to_sorted_tuples(result_df.select("node", "score"))) == pytest.approx(
        scores
    )


def test_recovers_known_communities_despite_hub_nodes(spark):
    rng = random.Random(3)
    edges = {
        (f"c{g}-{c}", f"p{g}-{p}")
        for g in range(4)
        for c in range(40)
        for p in rng.sample(range(12), 5)
    }
    edges |= {(f"c{g}-{c}", "best seller") for g in range(4) for c in range(0, 40, 2)}
    edges |= {("shared account", f"p{g}-{p}") for g in range(4) for p in range(12)}
    edges |= {("c9-0", "p9-0"), ("c9-1", "p9-0")}
    actual = to_sorted_tuples(
        bipartite_communities(
            spark.createDataFrame(sorted(edges), "left string, right string")
        )
    )
    assert [node for node, _ in actual] == sorted(
        {node for edge in edges for node in edge}
    )
    group_communities = {
        (node[1], community) for node, community in actual if node[1].isdigit()
    }
    assert (
        len(group_communities)
        == len({community for _, community in group_communities})
        == 5
    )


def modularity(spark, edges: set[tuple[str, str]]) -> float:
    assignments = to_sorted_tuples(
        bipartite_communities(
            spark.createDataFrame(sorted(edges), "left string, right string")
        )
    )
    assert [node for node, _ in assignments] == sorted(
        {node for edge in edges for node in edge}
    )
    community_by_node = dict(assignments)
    left_degrees, right_degrees = (
        Counter(community_by_node[edge[side]] for edge in edges) for side in (0, 1)
    )
    n_expected_internal = sum(
        left_degrees[community] * right_degrees[community] for community in left_degrees
    ) / len(edges)
    return (
        sum(community_by_node[src] == community_by_node[dst] for src, dst in edges)
        - n_expected_internal
    ) / len(edges)


def test_splits_long_chain_into_communities(spark, as_if_large):
    assert (
        modularity(
            spark, {(f"c{n}", f"p{n + step}") for n in range(8) for step in (0, 1)}
        )
        > 0.5
    )


def test_detects_communities_in_ring_of_1000_groups(spark):
    rng, groups = random.Random(2), range(1_000)
    edges = {
        (f"c{g}-{c}", f"p{g}-{p}")
        for g in groups
        for c in range(12)
        for p in rng.sample(range(5), 3)
    }
    edges |= {(f"c{g}-0", f"p{(g + 1) % len(groups)}-0") for g in groups} | {
        ("walk-in", f"p{g}-1") for g in groups
    }
    assert modularity(spark, edges) > 0.93


@pytest.mark.parametrize(
    "limits", [(1000, 1000), (4, 16), (0, 25), (4, 40, 20)], ids=str
)
@pytest.mark.parametrize("min_common", [1, 2])
def test_cooccurrence_counts_are_exact_for_large_baskets(spark, limits, min_common):
    rng = random.Random(5)
    sizes = [60, 45, 20, *(rng.randrange(1, 7) for _ in range(80))]
    entries = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.choices(range(70), k=size)
    ]
    item_baskets = {
        item: {basket for basket, basket_item in entries if basket_item == item}
        for _, item in entries
    }
    expected = []
    for item, baskets in sorted(item_baskets.items()):
        ranked = sorted(
            (-len(baskets & other_baskets), other)
            for other, other_baskets in item_baskets.items()
            if other != item
        )
        top_items = [(other, -n) for n, other in ranked[:3] if -n >= min_common]
        expected += [
            (item, rank, other, n, n / len(baskets | item_baskets[other]))
            for rank, (other, n) in enumerate(top_items, 1)
        ]
    baskets_df = spark.createDataFrame(entries, "basket bigint, item bigint")
    assert (
        to_sorted_tuples(top_cooccurring_items(baskets_df, 3, min_common, *limits))
        == expected
    )


def test_shuffle_size_scales_linearly_with_large_basket_count(spark, monkeypatch):
    original_in_tiles = cooccurrence._in_tiles
    shuffle_row_counts = []

    def spy_in_tiles(*args):
        shuffle_row_counts.append(original_in_tiles(*args).count())
        return original_in_tiles(*args)

    monkeypatch.setattr(cooccurrence, "_in_tiles", spy_in_tiles)
    for n_baskets in (50, 100):
        baskets_df = spark.range(40 * n_baskets).selectExpr(
            "id div 40 AS basket", "id % 40 AS item"
        )
        top_cooccurring_items(
            baskets_df, 3, small_basket=4, tile_items=20, tile_entries=100
        )
    assert shuffle_row_counts == [8_000, 16_000]


def test_recovers_known_clusters_regardless_of_partitioning(spark):
    centroids = np.array([[0, 0], [10, 0], [0, 10], [30, 30]])
    noise = np.random.default_rng(1).normal(size=(200, 2))
    rows = [(n, (centroids[n % 4] + offset).tolist()) for n, offset in enumerate(noise)]
    points_df = spark.createDataFrame(rows, "n int, point array<double>")
    first, second = (
        to_sorted_tuples(
            assign_clusters(
                points_df.repartition(n_partitions), "n", col("point"), 4, 9
            ).drop("point")
        )
        for n_partitions in (2, 5)
    )
    assert first == second
    assert sorted(
        cluster for _, cluster in {(n % 4, cluster) for n, cluster in first}
    ) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("values", "n_clusters"),
    [
        ([], 0),
        ([1.0], 1),
        ([1.0] * 5, 1),
        ([1.0, 2.0, 2.0], 2),
        ([0.0] * 300 + [1e-9, 1e-6, 1e-3, 1.0], 5),
    ],
)
def test_cluster_count_matches_distinct_point_count_up_to_k(spark, values, n_clusters):
    points_df = spark.createDataFrame(list(enumerate(values)), "n int, x double")
    actual = to_sorted_tuples(assign_clusters(points_df, "n", array("x"), 5, 0))
    assert len(actual) == len(values)
    assert {cluster for _, _, cluster in actual} == set(range(n_clusters))
