"""Community detection in bipartite graphs by modularity maximization.

Each right-side node starts in its own community. Label propagation alternates between the sides, moving
each node to the community where its edge count most exceeds the null model's expectation (Barber,
"Modularity and community detection in bipartite networks", 2007). After each iteration, communities are
merged where that increases modularity. No step can decrease modularity. Subtracting the expected edges
stops a high-degree node, such as a best seller, from pulling every node into one community.

Labels, volumes and merges are all DataFrames, so there is no limit on the number of communities.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    min_by,
    struct,
)

from lakewright.operators.skew import SaltedRows, lookup
from lakewright.workspace import (
    Scratch,
    materialize,
    materialize_with_count,
    observe_metrics,
)


class _BipartiteGraph:
    """Edges with each endpoint's share (degree / edge count). A community's volume is the sum of its nodes' shares."""

    def __init__(self, edges: DataFrame, n_edges: int):
        self._n_edges, weighted = n_edges, edges
        for side in ("left", "right"):
            shares = edges.groupBy(side).agg(
                (count("*") / n_edges).alias(f"{side}_share")
            )
            weighted = lookup(weighted, shares, [side], "inner")
        weighted = materialize(weighted, "edges")
        self._edges_by = {
            side: SaltedRows(weighted, [side]) for side in ("left", "right")
        }

    def tallies(self, labels: DataFrame, src_side: str, dst_side: str) -> DataFrame:
        """Propagate labels from ``src_side`` and return the best ``community`` for each ``dst_side`` node.

        ``surplus`` is the node's modularity contribution, and ``votes`` its edge weight to each adjacent community.
        """
        volumes = labels.groupBy("community").agg(F.sum("share").alias("volume"))
        src_labels = lookup(
            labels.select(col("node").alias(src_side), "community"),
            volumes,
            ["community"],
            "inner",
        )
        votes = (
            self._edges_by[src_side]
            .join(src_labels, "inner")
            .groupBy(
                col(dst_side).alias("node"),
                col(f"{dst_side}_share").alias("share"),
                "community",
            )
            .agg(
                (count("*") / self._n_edges).alias("links"),
                F.max("volume").alias("volume"),
            )
        )
        contribution = col("links") - col("share") * col("volume")
        return votes.groupBy("node", "share").agg(
            min_by("community", struct(-self._steady(contribution), "community")).alias(
                "community"
            ),
            F.max(contribution).alias("surplus"),
            collect_list(struct(col("community").alias("other"), "links")).alias(
                "votes"
            ),
        )

    def _steady(self, gain: Column) -> Column:
        """Scale a gain by the edge count and round it, so floating-point summation order cannot affect ties."""
        return F.round(gain * self._n_edges, 9)

    def merges(self, left: DataFrame, right: DataFrame, scratch: Scratch) -> DataFrame:
        """Map each ``community`` to its highest-gain merge target, ``other``, if that is larger and not itself moving.

        When several communities share a target, each one's gain must exceed the modularity lost by merging with
        those ranked before it, so all merges can be applied at once.
        """
        sides = left.selectExpr("community", "share AS l"), right.selectExpr(
            "community", "share AS r"
        )
        volumes = (
            sides[0]
            .unionByName(sides[1], True)
            .groupBy("community")
            .agg(F.sum("l"), F.sum("r"))
            .na.fill(0)
        )
        own_volumes = volumes.toDF("community", "l", "r")
        other_volumes = volumes.toDF("other", "other_l", "other_r")

        def expected_weight(other_l: Column, other_r: Column) -> Column:
            return col("l") * other_r + col("r") * other_l

        cross_edges = right.select("community", inline("votes")).filter(
            col("community") != col("other")
        )
        symmetric_edges = cross_edges.unionByName(
            cross_edges.toDF("other", "community", "links")
        )
        pairs = symmetric_edges.groupBy("community", "other").agg(
            F.sum("links").alias("links")
        )
        pairs = pairs.join(other_volumes, "other").join(own_volumes, "community")
        gain = self._steady(
            col("links") - expected_weight(col("other_l"), col("other_r"))
        )
        best = min_by(struct("*"), struct(-col("gain"), "other")).alias("best")
        best_pairs = (
            pairs.withColumn("gain", gain)
            .filter("gain > 0")
            .groupBy("community")
            .agg(best)
            .select("best.*")
        )
        volume_diff = self._steady(expr("other_l + other_r - l - r"))
        candidates = scratch.store(
            best_pairs.filter(
                (volume_diff > 0)
                | (volume_diff == 0) & (col("other") < col("community"))
            )
        )

        eligible = candidates.join(
            candidates.select(col("community").alias("other")), "other", "left_anti"
        )
        target_window = Window.partitionBy("other").orderBy(desc("gain"), "community")
        loss = self._steady(
            expected_weight(
                *(F.sum(name).over(target_window) - col(name) for name in ("l", "r"))
            )
        )
        return scratch.store(
            eligible.withColumn("loss", loss)
            .filter("gain > loss")
            .select("community", "other")
        )


def _merge_communities(labels: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup(labels, merges, ["community"])
    return joined.select(
        "node", "share", coalesce("other", "community").alias("community")
    )


def bipartite_communities(edges: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Assign each ``node`` of the distinct ``left``-``right`` edges to a ``community``, identified by a node id.

    Merging and label propagation repeat until an iteration improves modularity by less than ``min_gain``.
    """
    edges, n_edges = materialize_with_count(edges.select("left", "right"), "edges")
    if not n_edges:
        return edges.toDF("node", "community")
    graph = _BipartiteGraph(edges, n_edges)
    modularity = -1.0
    scratch = Scratch(edges.sparkSession)
    right = edges.groupBy(col("right").alias("node")).agg(
        (count("*") / n_edges).alias("share")
    )
    right = right.withColumn("community", col("node"))
    while True:
        previous_scratch = scratch
        scratch = Scratch(edges.sparkSession)
        left = scratch.store(
            graph.tallies(right, "right", "left").select("node", "share", "community")
        )
        right, observation = observe_metrics(
            graph.tallies(left, "left", "right"), modularity=F.sum("surplus")
        )
        right = scratch.store(right)
        previous_scratch.release()
        if observation.get["modularity"] - modularity < min_gain:
            return left.select("node", "community").union(
                right.select("node", "community")
            )
        modularity = observation.get["modularity"]
        right = _merge_communities(right, graph.merges(left, right, scratch))
