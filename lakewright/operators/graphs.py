"""Graph traversal and ranking over edge lists with ``node`` and ``neighbour`` columns.

Edges are materialized once, and those of high-degree nodes are salted. Each iteration is one join and
one aggregation with a map-side combine. Intermediate results are materialized to truncate lineage.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from lakewright.operators.projection import union_all
from lakewright.operators.skew import SaltedRows, lookup
from lakewright.workspace import (
    materialize,
    materialize_with_count,
    observe_metrics,
    scratch_folder,
)

_MATERIALIZE_INTERVAL = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, scanning the input once."""
    forward = struct("node", "neighbour")
    reverse = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, reverse)))


def breadth_first_search(
    edges: DataFrame, origins: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Find every node within ``max_hops`` of a ``node`` in ``origins``. Edges must be symmetric.

    Returns ``node``, its minimum ``hops``, the nearest ``origin``, its predecessor ``via`` and the
    other columns of that edge. Ties are broken by the smallest of these values, in that order.
    """
    spark = edges.sparkSession
    scratch_dir = scratch_folder(edges.sparkSession, "search")
    edge_attributes = [
        name for name in edges.columns if name not in ("node", "neighbour")
    ]
    adjacency = SaltedRows(materialize(edges, "edges"), ["node"])

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        out_edges = adjacency.join(frontier.select("node", "origin"), "inner")
        path = F.min(
            struct("origin", col("node").alias("via"), *edge_attributes)
        ).alias("path")
        return (
            out_edges.groupBy("neighbour")
            .agg(path)
            .select(col("neighbour").alias("node"), "path.*")
        )

    start_nodes = origins.select("node", col("node").alias("origin")).distinct()
    new_nodes = union_all([expand_frontier(start_nodes).limit(0), start_nodes])
    recent_levels = []
    for hops in itertools.count():
        level, observation = observe_metrics(
            new_nodes.withColumn("hops", lit(hops)), n_nodes=count("*")
        )
        level.write.parquet(f"{scratch_dir}/{hops}")
        if hops == max_hops or not observation.get["n_nodes"]:
            return spark.read.schema(level.schema).parquet(
                scratch_dir, recursiveFileLookup=True
            )
        # Edges are symmetric, so any visited neighbour is in the current or previous level.
        recent_levels = [
            *recent_levels[-1:],
            spark.read.schema(level.schema).parquet(f"{scratch_dir}/{hops}"),
        ]
        new_nodes = _exclude_visited(
            expand_frontier(recent_levels[-1]), union_all(recent_levels)
        )


def _exclude_visited(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """Anti join using a left join and filter, which Spark does not push below the aggregation of high-degree nodes."""
    flagged = candidates.join(
        visited.select("node", lit(True).alias("_visited")), "node", "left"
    )
    return flagged.filter(col("_visited").isNull()).drop("_visited")


def traverse_chains(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``origins``, given at most one ``neighbour`` per node. Cycles are allowed.

    Pointer jumping doubles the distance covered in each iteration, so a million-node chain takes twenty.
    """
    visited = materialize(origins.select("node").distinct(), "reached")
    while True:
        successors = (
            edges.join(visited, "node", "left_semi")
            .select(col("neighbour").alias("node"))
            .distinct()
        )
        new_nodes, n_new_nodes = materialize_with_count(
            _exclude_visited(successors, visited), "reached"
        )
        if not n_new_nodes:
            return visited
        two_hop_edges = lookup(
            edges, edges.toDF("neighbour", "beyond"), ["neighbour"], "inner"
        )
        edges = materialize(
            two_hop_edges.select("node", col("beyond").alias("neighbour")), "links"
        )
        visited = visited.union(new_nodes)


def personalized_pagerank(
    edges: DataFrame,
    origins: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Compute PageRank with restarts at the nodes in ``origins``. Edges must be distinct and symmetric.

    Returns each ``node`` with its ``degree`` and ``score``. Scores sum to 1, or are all 0 if there are no origins.
    """
    edges = materialize(edges, "edges")
    nodes, observation = observe_metrics(
        union_all([edges, origins.select("node")])
        .groupBy("node")
        .agg(
            count("neighbour").alias("degree"),
            bool_or(col("neighbour").isNull()).alias("is_origin"),
        )
        .filter(col("degree") > 0),
        n_origins=count_if("is_origin"),
    )
    nodes = materialize(nodes, "nodes")
    initial_score = col("is_origin").cast("double") / max(
        observation.get["n_origins"], 1
    )
    scores = nodes.select("node", "degree", initial_score.alias("score"))
    restart_scores = nodes.select(
        "node", "degree", (restart_prob * initial_score).alias("score")
    )

    adjacency = SaltedRows(edges, ["node"])
    contribution = ((1 - restart_prob) * col("score") / col("degree")).alias("score")
    aggs = [F.max("degree").alias("degree"), F.sum("score").alias("score")]
    for iteration in range(iterations):
        if iteration and iteration % _MATERIALIZE_INTERVAL == 0:
            scores = materialize(scores, "scores")
        outgoing = adjacency.join(scores.select("node", contribution), "inner")
        incoming = outgoing.select(col("neighbour").alias("node"), "score")
        scores = union_all([restart_scores, incoming]).groupBy("node").agg(*aggs)
    return scores
