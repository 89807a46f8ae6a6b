"""Pattern detection jobs that run against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakewright.plans.customers.contacts import read_records
from lakewright.plans.customers.resolution import (
    get_customer_attributes,
    assign_unified_ids,
)
from lakewright.plans.patterns import behaviour, purchase_graph
from lakewright.plans.sales.silver import build_silver
from lakewright.plans.sales.transactions import attach_keys, read_transactions
from lakewright.sources.sinks import replace_parquet
from lakewright.sources.tables import read_table
from lakewright.workspace import scratch_folder

FEATURES_AS_OF = "2024-07-01"


def _load_features(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    return behaviour.build_purchase_features(
        read_transactions(spark, data_dir),
        assign_unified_ids(read_records(spark, data_dir)),
        as_of,
    )


def customer_features(
    spark: SparkSession, data_dir: str, as_of: str = FEATURES_AS_OF
) -> DataFrame:
    """Write and return the gold table of purchase features per unified customer, across both sales systems."""
    return replace_parquet(
        _load_features(spark, data_dir, as_of), scratch_folder(spark, "features")
    )


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    seed: int = 0,
    as_of: str = FEATURES_AS_OF,
) -> DataFrame:
    """Cluster unified customers by purchase recency, frequency and amount (RFM)."""
    return behaviour.cluster_customers(_load_features(spark, data_dir, as_of), k, seed)


def purchase_graph_search(
    spark: SparkSession, data_dir: str, segment: str = "watchlist", max_hops: int = 4
) -> DataFrame:
    """Find all nodes within ``max_hops`` of a segment's customers, with their hop count and nearest origin."""
    silver = build_silver(spark, data_dir)
    customers = get_customer_attributes(
        read_table(spark, data_dir, "crm_events"), silver.customers
    )
    return purchase_graph.search(
        attach_keys(*silver), customers.filter(col("segment") == segment), max_hops
    )


def purchase_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers and products by their graph proximity to customers who voided a sale."""
    return purchase_graph.rank_by_void_proximity(
        read_table(spark, data_dir, "f2_transactions")
    )


def purchase_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer and product in F2 sales to a community."""
    return purchase_graph.detect_communities(
        read_table(spark, data_dir, "f2_transactions")
    )


def product_copurchase_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product."""
    return purchase_graph.find_top_copurchases(
        read_table(spark, data_dir, "f2_transactions")
    )
