"""Test the pattern queries whose expected results cannot be expressed in SQL."""

from collections import Counter

import numpy as np
import pytest

from lakewright.plans.patterns import behaviour, queries
from lakewright.plans.patterns.sql import CUSTOMER_FEATURES, PURCHASE_EDGES
from tests.support import assert_good_clusters, run_sql, to_sorted_tuples

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir"]
)


@parametrize_datasets
def test_customer_cluster_quality_matches_independent_fits(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = to_sorted_tuples(queries.customer_clusters(spark, data_dir))
    features = to_sorted_tuples(
        run_sql(CUSTOMER_FEATURES, data_dir).select(
            ["customer_unified_id", *behaviour.Z_SCORE_FEATURES.values()]
        )
    )
    assert [row[0] for row in actual] == [row[0] for row in features]
    points = [row[1:4] for row in actual]
    if features:
        log_features = np.log1p(
            np.array([row[1:] for row in features], float).clip(min=0)
        )
        assert np.allclose(
            points,
            (log_features - log_features.mean(axis=0))
            / log_features.std(axis=0, ddof=1),
        )
    assert_good_clusters(points, [row[4] for row in actual], k=5)


def test_standardization_zeroes_constant_features_and_clips_negative_amounts(spark):
    schema = "customer_unified_id string, recency_days int, n_transactions bigint, net_amount double"
    features_df = spark.createDataFrame(
        [("a", 7, 1, -5.0), ("b", 7, 3, 0.0), ("c", 7, 7, -0.5)], schema
    )
    z_scores = np.array(
        [
            row[1:]
            for row in to_sorted_tuples(behaviour.standardize_features(features_df))
        ]
    )
    assert np.allclose(z_scores, [[0, -1, 0], [0, 0, 0], [0, 1, 0]])


@parametrize_datasets
def test_communities_cover_all_nodes_and_meet_modularity_threshold(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    purchases = to_sorted_tuples(run_sql(PURCHASE_EDGES, data_dir))
    edges = [
        (("customer", customer), ("product", product))
        for customer, product in purchases
    ]
    actual = to_sorted_tuples(queries.purchase_graph_communities(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        {node for edge in edges for node in edge}
    )

    community_by_node = {row[:2]: row[2] for row in actual}
    customer_degrees, product_degrees = (
        Counter(community_by_node[edge[side]] for edge in edges) for side in (0, 1)
    )
    n_internal = sum(
        community_by_node[customer] == community_by_node[product]
        for customer, product in edges
    )
    n_expected_internal = sum(
        customer_degrees[label] * product_degrees[label] / len(edges)
        for label in customer_degrees
    )
    assert n_internal - n_expected_internal >= (
        0.35 if tables == "sample_dir" else 0
    ) * len(edges)
