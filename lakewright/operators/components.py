"""Connected components by randomized contraction, for graphs of any size and diameter.

Each pass contracts every node into a random neighbour, which removes a constant fraction of the nodes, so
even one long chain takes a logarithmic number of passes (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Once few enough edges remain, a single task labels the rest.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lakewright.errors import ConvergenceError
from lakewright.operators.graphs import symmetrize_edges
from lakewright.operators.projection import union_all
from lakewright.operators.skew import lookup
from lakewright.workspace import (
    materialize,
    materialize_with_count,
    observe_metrics,
    scratch_scope,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One task can process this many edges with a few megabytes of memory in under a second.
EDGES_PER_TASK = 200_000
MAX_ITERATIONS = 100


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with its component's smallest node, using vectorized union-find with path compression."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["neighbour"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[endpoint], nodes).to_numpy()
        for endpoint in ("node", "neighbour")
    )
    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch([nodes, nodes.take(parent)], ["node", "component"])


def _renamed(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, leaving unmatched nodes unchanged."""
    mapping = labels.select(
        col("node").alias(column), col("component").alias("_renamed")
    )
    return (
        lookup(df, mapping, [column])
        .withColumn(column, coalesce("_renamed", column))
        .select(*df.columns)
    )


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass and return the node-to-leader mapping and the remaining edges.

    A node's leader is the node with the lowest seeded hash among itself and its neighbours.
    """
    candidates = symmetrize_edges(edges).select(
        "node", explode(array("node", "neighbour")).alias("component")
    )
    leader = min_by("component", struct(xxhash64("component", lit(seed)), "component"))
    leaders = materialize(
        candidates.groupBy("node").agg(leader.alias("component")), "leaders"
    )
    contracted_edges = _renamed(
        materialize(_renamed(edges, "node", leaders), "links"), "neighbour", leaders
    )
    remaining_edges = contracted_edges.filter(col("node") != col("neighbour")).select(
        least("node", "neighbour").alias("node"),
        greatest("node", "neighbour").alias("neighbour"),
    )
    return leaders, remaining_edges.distinct()


def connected_components(
    edges: DataFrame,
    n_edges: int,
    links_per_task: int = EDGES_PER_TASK,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected ``component``.

    ``edges`` is a materialized DataFrame of ``n_edges`` rows with ``node`` and ``neighbour`` columns.
    """
    with scratch_scope(edges.sparkSession) as materialize_result:
        leaders_by_pass = []
        while n_edges > links_per_task:
            if len(leaders_by_pass) == max_passes:
                raise ConvergenceError(
                    f"{n_edges} links are still open after {max_passes} passes"
                )
            leaders, remaining_edges = _contract(edges, seed=len(leaders_by_pass))
            leaders_by_pass.append(leaders)
            edges, n_edges = materialize_with_count(remaining_edges, "links")

        schema = edges.select("node", col("node").alias("component")).schema
        labels = edges.repartition(1).mapInArrow(_label_components, schema)
        if not leaders_by_pass:
            return materialize_result(labels, "components")
        labels = materialize(labels, "components")
        for leaders in reversed(leaders_by_pass):
            labels = materialize(_renamed(leaders, "component", labels), "components")
        min_nodes = (
            labels.groupBy("component")
            .agg(F.min("node").alias("least"))
            .toDF("node", "component")
        )
        return materialize_result(
            _renamed(labels, "component", min_nodes), "components"
        )


def merge_overlapping(
    nodes: DataFrame, groups: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Transitively merge overlapping groups and label each ``node`` with the smallest node in its ``component``.

    Assumes ``groups`` have sorted ``members`` and each node is in only a few groups. A group is identified by
    its smallest member, and only nodes in groups with different ids produce edges. The common case of a few
    matching records is therefore resolved in one shuffle, without generating pairs within a group.
    """
    memberships = groups.select(
        explode("members").alias("node"), col("members")[0].alias("head")
    )
    group_ids = (
        union_all([memberships, nodes])
        .groupBy("node")
        .agg(sort_array(collect_set("head")).alias("heads"))
    )
    initial_labels, observation = observe_metrics(
        group_ids.select(
            "node",
            coalesce(get("heads", 0), "node").alias("component"),
            F.slice("heads", 2, size("heads")).alias("others"),
        ),
        n_links=coalesce(F.sum(size("others")), lit(0)),
    )
    initial_labels = materialize(initial_labels, "homes")
    edges = initial_labels.select(
        col("component").alias("node"), explode("others").alias("neighbour")
    )
    labels = connected_components(edges, observation.get["n_links"], links_per_task)
    return _renamed(initial_labels.select("node", "component"), "component", labels)
