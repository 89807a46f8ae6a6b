"""Analysis of the bipartite graph that links customers to the products they purchased."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, instr, lit, substr, substring_index

from lakewright.functions.text import lower_trimmed, source_key
from lakewright.operators.communities import bipartite_communities
from lakewright.operators.cooccurrence import top_cooccurring_items
from lakewright.operators.graphs import (
    symmetrize_edges,
    breadth_first_search,
    personalized_pagerank,
)
from lakewright.plans.customers.resolution import UNIFIED_ID
from lakewright.plans.sales.products import PRODUCT_ID
from lakewright.plans.sales.transactions import is_paid


def _node_key(node_type: str, id_column: str) -> Column:
    return source_key(lit(node_type), col(id_column))


def _split_node_key(id_type: str) -> list[Column]:
    node = col("node")
    node_id = substr(node, instr(node, ":") + 1).cast(id_type)
    return [substring_index(node, ":", 1).alias("node_type"), node_id.alias("node_id")]


def _build_edges(
    sales: DataFrame, customer_col: str = "customer_id", product_col: str = "product_id"
) -> DataFrame:
    pairs = sales.select(customer_col, product_col).na.drop().distinct()
    return pairs.select(
        _node_key("customer", customer_col).alias("node"),
        _node_key("product", product_col).alias("neighbour"),
    )


def _get_f2_purchases_by_status(sales: DataFrame, status_code: str) -> DataFrame:
    return (
        sales.filter(lower_trimmed(col("status")) == status_code)
        .select("customer_id", "product_id")
        .na.drop()
    )


def search(keyed_sales: DataFrame, origins: DataFrame, max_hops: int) -> DataFrame:
    """Find unified customers and products within ``max_hops`` paid-purchase edges of the customers in ``origins``."""
    edges = symmetrize_edges(
        _build_edges(keyed_sales.filter(is_paid()), UNIFIED_ID, PRODUCT_ID)
    )
    visited = breadth_first_search(
        edges, origins.select(_node_key("customer", UNIFIED_ID).alias("node")), max_hops
    )
    origin_id = substr("origin", lit(len("customer:") + 1))
    return visited.select(
        *_split_node_key("string"), "hops", origin_id.alias("origin_id")
    )


def rank_by_void_proximity(
    sales: DataFrame, iterations: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Score F2 customers and products with personalized PageRank, seeded from customers who voided a sale."""
    seed_nodes = _get_f2_purchases_by_status(sales, "v").select(
        _node_key("customer", "customer_id").alias("node")
    )
    scores = personalized_pagerank(
        symmetrize_edges(_build_edges(sales)), seed_nodes, iterations, restart_prob
    )
    return scores.select(*_split_node_key("bigint"), "degree", "score")


def detect_communities(sales: DataFrame) -> DataFrame:
    """Assign F2 customers and products to densely connected communities of the purchase graph."""
    communities = bipartite_communities(_build_edges(sales).toDF("left", "right"))
    return communities.select(
        *_split_node_key("bigint"), col("community").alias("community_id")
    )


def find_top_copurchases(
    sales: DataFrame, k: int = 5, min_common: int = 2
) -> DataFrame:
    """Return the top ``k`` co-purchased products for each F2 product, ranked by shared paying customers."""
    top_items = top_cooccurring_items(
        _get_f2_purchases_by_status(sales, "p").toDF("basket", "item"), k, min_common
    )
    return top_items.withColumnsRenamed(
        {"item": "product_id", "other": "other_product_id"}
    )
