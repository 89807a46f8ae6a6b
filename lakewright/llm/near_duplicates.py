"""Group near-duplicate documents as connected components of a Jaccard similarity graph over their shingle sets.

1. Documents with identical sets collapse into one node, so any number of exact duplicates costs one aggregation.
2. Nodes are assigned to MinHash LSH buckets. Each node is paired only with its bucket's centre, forming a star graph,
   so a bucket of ``m`` nodes yields ``m - 1`` candidate pairs. Each pair is verified against the full sets.
3. A star misses the edge between two nodes that are both dissimilar to its centre. Nodes in buckets that still span
   multiple components are therefore indexed by their rarest shingles, on which any similar pair must overlap (the
   prefix and position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).
   A second star per index bucket, centred on the node most similar to the others, resolves large clusters.
4. Remaining pairs that could merge two components are verified individually, with large buckets split into blocks
   across tasks.

As a result, bucket sizes are never capped, and every edge between nodes that share a bucket is accounted for.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakewright.llm.joins import MaterializedLookup, nest_rows, unnest_rows
from lakewright.llm.minhash import LshBands, shingle_sets
from lakewright.llm.tasks import corpus, map_slices
from lakewright.llm.words import sizes_to_bounds, list_array
from lakewright.operators.components import connected_components
from lakewright.operators.skew import lookup
from lakewright.workspace import materialize, materialize_with_count, scratch_scope

# Approximate number of nodes per block when the final pairwise step splits a bucket.
BLOCK_NODES = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80

    def reached(self, n_shared: Column, size: Column, other_size: Column) -> Column:
        return 100 * n_shared >= self.percent * (size + other_size - n_shared)


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, bands: LshBands
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        buckets = list_array(
            bands.buckets(sets).ravel(), np.arange(len(sets) + 1) * bands.n_bands
        )
        return [
            batch["doc_id"],
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            buckets,
        ]

    sketches = map_slices(
        texts,
        sketch_batch,
        "doc_id bigint, size bigint, digest binary, buckets array<bigint>",
    )
    return materialize(
        sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )


def _load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute ``shingles`` from one document per node. The digest disambiguates rows that share a ``doc_id``."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        shingles = list_array(
            np.concatenate(sets).view(np.int64), sizes_to_bounds(list(map(len, sets)))
        )
        is_match = [
            xxhash.xxh3_128_digest(s) == digest
            for s, digest in zip(sets, batch["digest"].to_pylist())
        ]
        return [batch["node"].filter(is_match), shingles.filter(is_match)]

    node_lookup = MaterializedLookup(
        nodes.select("doc_id", "digest", "node"), "wanted", lit(6)
    )
    sets = map_slices(
        node_lookup.onto(texts, ["doc_id"]),
        shingle_batch,
        "node bigint, shingles array<bigint>",
    )
    sets, n_sets = materialize_with_count(
        sets.withColumn("size", F.size("shingles").cast("bigint")), "sets"
    )
    return (
        sets
        if n_sets == node_lookup.n_rows
        else materialize(sets.dropDuplicates(["node"]), "sets")
    )


class _SimilarityGraph:
    """Tracks the edges verified so far and their connected components."""

    def __init__(self, sets: DataFrame, similarity: SimilarityConfig):
        self._sets, self._similarity = sets, similarity
        self._links: DataFrame | None = None
        self._n_links = 0
        self._components: MaterializedLookup | None = None

    def confirm(self, candidates: DataFrame) -> None:
        """Add an edge for each (``node``, ``neighbour``) pair whose exact Jaccard similarity meets the threshold."""
        pairs = MaterializedLookup(
            candidates.select("node", "neighbour").distinct(), "candidates"
        )
        if not pairs.n_rows:
            return
        neighbours = MaterializedLookup(
            pairs.rows.select(col("neighbour").alias("node")).distinct(), "neighbours"
        )
        neighbour_sets = neighbours.onto(self._sets, ["node"], "semi").toDF(
            "neighbour", "other_shingles", "other_size"
        )
        paired_sets = lookup(
            pairs.onto(self._sets, ["node"]), neighbour_sets, ["neighbour"], "inner"
        )
        n_shared = F.size(array_intersect("shingles", "other_shingles")).cast("bigint")
        similar_pairs = paired_sets.filter(
            self._similarity.reached(n_shared, col("size"), col("other_size"))
        )
        edges = MaterializedLookup(similar_pairs.select("node", "neighbour"), "links")
        if edges.n_rows:
            self._links = (
                edges.rows if self._links is None else self._links.union(edges.rows)
            )
            self._n_links += edges.n_rows
            self._components = MaterializedLookup(
                connected_components(self._links, self._n_links), "components"
            )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the current ``component`` of each ``node``."""
        df = df.drop("component")
        if self._components is None:
            return df.withColumn("component", col("node"))
        return self._components.onto(df, ["node"], "left").withColumn(
            "component", coalesce("component", "node")
        )


def _spans_components() -> Column:
    return (F.min("component") != F.max("component")).alias("is_open")


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair each non-centre ``node`` in a ``bucket`` with the centre as its ``neighbour``, including both set sizes."""
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    centres = entries.groupBy("bucket").agg(
        F.min("node").alias("neighbour"),
        min_by("size", "node").alias("other_size"),
        count("*").alias("n_nodes"),
    )
    centre_lookup = MaterializedLookup(
        centres.filter(col("n_nodes") > 1).drop("n_nodes"), "centres"
    )
    return materialize(
        centre_lookup.onto(entries, ["bucket"]).filter(col("node") != col("neighbour")),
        "stars",
    )


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index of each set's rarest shingles, with one ``bucket`` per shingle.

    ``rest`` counts the set's shingles from that one onward, in ascending order of frequency. A similar pair co-occurs
    in the bucket of its rarest shared shingle, where each side's ``rest`` is an upper bound on the overlap.
    """
    shingles = sets.select("node", "size", explode("shingles").alias("bucket"))
    frequencies = MaterializedLookup(
        shingles.groupBy("bucket").count().filter(col("count") > 1), "frequencies"
    )
    rarest_first = sort_array(collect_list(struct("count", "bucket")))["bucket"].alias(
        "ordered"
    )
    sorted_sets = (
        frequencies.onto(shingles, ["bucket"]).groupBy("node", "size").agg(rarest_first)
    )
    entries = sorted_sets.withColumn("n", F.size("ordered")).select(
        "*", posexplode("ordered").alias("at", "bucket")
    )
    n_remaining = (col("n") - col("at")).cast("bigint")
    return entries.filter(100 * n_remaining >= similarity.percent * col("size")).select(
        "bucket", "node", "size", n_remaining.alias("rest")
    )


def _join_across_components(entries: DataFrame, other: Column) -> DataFrame:
    """Pair each entry with every ``other`` in its bucket that is outside the bucket's largest component.

    This avoids generating pairs within the largest component. Entries outside it are replicated to every block of
    the bucket.
    """
    buckets = entries.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = buckets.agg(
        _spans_components(),
        max_by("component", struct("count", "component")).alias("largest"),
        ceil(F.sum("count") / BLOCK_NODES).alias("n_blocks"),
    )
    left = MaterializedLookup(
        buckets.filter("is_open").drop("is_open"), "largest"
    ).onto(entries, ["bucket"])
    block_ids = explode(sequence(lit(0), col("n_blocks") - 1)).alias("block")
    replicated = left.filter(col("component") != col("largest")).select(
        "bucket", block_ids, other.alias("other")
    )
    pairs = left.withColumn("block", pmod(xxhash64("node"), "n_blocks")).join(
        replicated, ["bucket", "block"]
    )
    return pairs.filter(
        (col("component") == col("largest")) | (col("node") > col("other.node"))
    )


def _generate_remaining_candidates(
    star_edges: DataFrame,
    sets: DataFrame,
    graph: _SimilarityGraph,
    similarity: SimilarityConfig,
) -> Iterator[DataFrame]:
    """Yield candidate pairs the star edges may have missed. Each batch must be verified before requesting the next."""
    pending_buckets = (
        graph.labelled(star_edges)
        .groupBy("bucket")
        .agg(_spans_components())
        .filter("is_open")
    )
    pending_buckets = MaterializedLookup(pending_buckets.select("bucket"), "open")
    if not pending_buckets.n_rows:
        return
    pending_nodes = MaterializedLookup(
        pending_buckets.onto(star_edges, ["bucket"], "semi").select("node").distinct(),
        "unsettled",
    )
    entries = materialize(
        graph.labelled(
            _build_prefix_index(pending_nodes.onto(sets, ["node"], "semi"), similarity)
        ),
        "prefixes",
    )

    size = col("size")
    n_remaining = col("rest")
    node = col("node")
    other = struct(node, size, n_remaining, "component")
    centre = max_by(other, struct(n_remaining / size, -size, -node)).alias("other")
    buckets = entries.groupBy("bucket").agg(
        _spans_components(), F.min(size).alias("least_size"), centre
    )
    entries = MaterializedLookup(buckets.filter("is_open"), "centres", lit(10)).onto(
        entries, ["bucket"]
    )
    entries = MaterializedLookup(
        entries.filter(similarity.reached(n_remaining, size, col("least_size"))),
        "prefixes",
    )
    if not entries.n_rows:
        return

    def prune_candidates(pairs: DataFrame) -> DataFrame:
        can_match = similarity.reached(
            least(n_remaining, "other.rest"), size, col("other.size")
        )
        is_cross_component = col("component") != col("other.component")
        return pairs.filter(can_match & is_cross_component).select(
            "node", col("other.node").alias("neighbour")
        )

    yield prune_candidates(entries.rows)

    non_centre_entries = graph.labelled(
        entries.rows.filter(node != col("other.node")).drop("other")
    )
    yield prune_candidates(_join_across_components(non_centre_entries, other))


def _find_duplicate_groups(
    texts: DataFrame, similarity: SimilarityConfig, bands: LshBands
) -> DataFrame:
    sketches = _compute_sketches(texts, similarity, bands)
    nodes = materialize(
        sketches.filter((col("size") > 0) & col("doc_id").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
            first("buckets").alias("buckets"),
            count("*").alias("n_copies"),
        ),
        "nodes",
    )
    edges = _build_star_edges(nodes)
    endpoints = MaterializedLookup(
        edges.select(explode(array("node", "neighbour")).alias("node")).distinct(),
        "starred",
    )
    sets = _load_shingle_sets(
        texts, endpoints.onto(nodes, ["node"], "semi"), similarity
    )

    graph = _SimilarityGraph(sets, similarity)
    graph.confirm(
        edges.filter(
            similarity.reached(
                least("size", "other_size"), edges["size"], edges["other_size"]
            )
        )
    )
    for candidates in _generate_remaining_candidates(edges, sets, graph, similarity):
        graph.confirm(candidates)

    labelled = graph.labelled(nodes.drop("buckets"))
    groups = labelled.groupBy("component").agg(
        F.min("doc_id").alias("least_id"), F.sum("n_copies").alias("n_rows")
    )
    groups = MaterializedLookup(
        groups.filter(col("n_rows") > 1).drop("n_rows"), "groups"
    )
    min_ids = MaterializedLookup(
        groups.onto(labelled, ["component"]).select("digest", "least_id"),
        "grouped",
        lit(5),
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("least_id", "doc_id"))
    return min_ids.onto(sketches, ["digest"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bands: LshBands = LshBands(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ID) and ``kept`` for every row.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than the shingle size forms a single shingle. A null or blank text has no shingles and matches nothing. A row with
    a null ID also matches nothing and is kept with a null ``component_id``. Duplicate rows each get the same result.
    Texts are compared in full, other columns are ignored, and empty input returns no rows.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        return persist_result(
            _find_duplicate_groups(corpus(docs), similarity, bands), "groups"
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bands: LshBands = LshBands(),
) -> DataFrame:
    """Deduplicate ``docs``, returning the document with the smallest ID in each group unchanged.

    Rows that share an ID count as one document. If it is kept, only one row is returned: the one whose text sorts
    first.
    """
    results = find_near_duplicates(docs, similarity, bands).filter(
        col("doc_id").isNotNull()
    )
    by_id = results.groupBy("doc_id").agg(
        bool_or("kept").alias("stays_once"), count("*").alias("n_rows")
    )
    affected = MaterializedLookup(
        by_id.filter(~col("stays_once") | (col("n_rows") > 1)).drop("n_rows"),
        "affected",
    )
    deduplicated = affected.onto(nest_rows(docs), ["doc_id"], "anti")
    duplicate_ids = MaterializedLookup(
        affected.rows.filter("stays_once").select("doc_id"), "repeated"
    )
    if duplicate_ids.n_rows:
        first_row = min_by(struct("text", "row"), struct("text")).alias("least")
        duplicates = duplicate_ids.onto(nest_rows(docs), ["doc_id"], "semi")
        deduplicated = deduplicated.unionByName(
            duplicates.groupBy("doc_id").agg(first_row).select("doc_id", "least.*")
        )
    return unnest_rows(deduplicated, docs)
