"""Explain merges by finding the shortest path from each record to the root record that supplies its unified id."""

import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, explode, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from lakewright.operators.graphs import breadth_first_search
from lakewright.operators.projection import union_all
from lakewright.operators.skew import lookup
from lakewright.plans.customers.resolution import (
    UNIFIED_ID,
    build_match_groups,
    extract_match_values,
    rule_name,
    assign_unified_ids,
)
from lakewright.workspace import materialize, materialize_with_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In-memory BFS of a customer with this many records takes a few seconds and a few hundred megabytes in one task.
RECORDS_PER_TASK = 250_000
GROUPS_PER_BATCH = 50_000
MAX_JOIN_HOPS = 2

_BFS_SCHEMA = pa.schema(
    {
        "node": pa.string(),
        "origin": pa.string(),
        "hops": pa.int32(),
        "via": pa.string(),
        "rule": pa.int32(),
    }
)


def _bfs_in_memory(groups: pa.Table) -> pa.Table:
    """Run BFS over complete customer clusters. Sorted traversal breaks ties by smallest parent, then rule."""
    groups_by_node = defaultdict(list)
    for rule, members in zip(
        groups["rule"].to_pylist(), groups["members"].to_pylist(), strict=True
    ):
        for member in members:
            groups_by_node[member].append((rule, members))
    origin_by_node = {origin: origin for origin in groups[UNIFIED_ID].to_pylist()}
    frontier, hops, rows = list(origin_by_node), 0, []
    while frontier:
        level = sorted(frontier)
        frontier = []
        hops = hops + 1
        for parent in level:
            for rule, members in sorted(groups_by_node[parent]):
                for node in (
                    member for member in members if member not in origin_by_node
                ):
                    origin_by_node[node] = origin_by_node[parent]
                    frontier.append(node)
                    rows.append(
                        {
                            "node": node,
                            "origin": origin_by_node[parent],
                            "hops": hops,
                            "via": parent,
                            "rule": rule,
                        }
                    )
    return pa.Table.from_pylist(rows, _BFS_SCHEMA)


def _bfs_with_joins(
    groups: DataFrame, customers: DataFrame, max_hops: int | None = None
) -> DataFrame:
    memberships = groups.select("rule", explode("members").alias("node"), "members")
    edges = memberships.select(
        "node", explode(array_remove("members", col("node"))).alias("neighbour"), "rule"
    )
    return breadth_first_search(
        edges, customers.select(col(UNIFIED_ID).alias("node")), max_hops
    )


def find_link_paths(
    records: DataFrame, records_per_task: int = RECORDS_PER_TASK
) -> DataFrame:
    """Return each record's distance in ``hops`` from its root record, with the parent and rule of the last edge.

    The first hops use joins and cover nearly all customers. Joins cost one job per hop, so deeper clusters are
    batched in one shuffle and searched in memory. Only clusters too large for a single task fall back to joins.
    """
    groups, n_groups = materialize_with_count(
        build_match_groups(extract_match_values(records)).drop("value"), "groups"
    )
    crosswalk = assign_unified_ids(records, groups)
    shallow_paths = _bfs_with_joins(groups, crosswalk, MAX_JOIN_HOPS)
    unvisited = crosswalk.join(
        shallow_paths.select(col("node").alias("record_key")), "record_key", "left_anti"
    )
    deep_clusters = materialize(unvisited.groupBy(UNIFIED_ID).count(), "deep-customers")
    large_clusters, n_large = materialize_with_count(
        deep_clusters.where(col("count") > records_per_task), "large-customers"
    )

    groups = groups.withColumn("record_key", col("members")[0])
    groups = groups.join(
        lookup(crosswalk, deep_clusters, [UNIFIED_ID], "left_semi"), "record_key"
    ).drop("record_key")
    deep_paths = []
    if n_large:
        deep_paths.append(
            _bfs_with_joins(
                lookup(groups, large_clusters, [UNIFIED_ID], "left_semi"),
                large_clusters,
            )
        )
        groups = lookup(groups, large_clusters, [UNIFIED_ID], "left_anti")
    n_batches = (
        records.sparkSession.sparkContext.defaultParallelism
        + n_groups // GROUPS_PER_BATCH
    )
    batches = groups.withColumn(
        "batch", pmod(xxhash64(UNIFIED_ID), lit(n_batches))
    ).groupBy("batch")
    deep_paths.append(
        batches.applyInArrow(_bfs_in_memory, from_arrow_schema(_BFS_SCHEMA))
    )

    return shallow_paths.unionByName(
        union_all(deep_paths).where(col("hops") > MAX_JOIN_HOPS)
    ).select(
        col("node").alias("record_key"),
        col("origin").alias(UNIFIED_ID),
        "hops",
        col("via").alias("via_record"),
        rule_name(col("rule")).alias("via_rule"),
    )
