"""Purchase behaviour features and clustering for unified customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    size,
    stddev_samp,
    when,
)

from lakewright.functions.dates import timestamp_ntz_literal
from lakewright.functions.money import sum_counts, sum_money
from lakewright.operators.clustering import assign_clusters
from lakewright.plans.customers.resolution import UNIFIED_ID
from lakewright.plans.sales.transactions import is_paid, txn_date, with_customer
from lakewright.workspace import materialize, observe_metrics

# Maps each z-score column used for clustering to its source feature.
Z_SCORE_FEATURES = {
    "z_recency": "recency_days",
    "z_frequency": "n_transactions",
    "z_amount": "net_amount",
}


def _count_distinct_low_cardinality(column: str) -> Column:
    """Count distinct values of a low-cardinality column, avoiding the row expansion of multiple distinct aggregates."""
    return size(collect_set(column)).cast("bigint")


def build_purchase_features(
    transactions: DataFrame, customers: DataFrame, as_of: str
) -> DataFrame:
    """Build one feature row per known customer with a paid sale before the ``as_of`` date."""
    daily_totals = (
        transactions.filter(
            is_paid() & (col("occurred_at") < timestamp_ntz_literal(as_of))
        )
        .groupBy("source", "source_customer_id", txn_date(), "channel")
        .agg(count("*").alias("n_transactions"), sum_money("net_amount"))
    )
    return (
        with_customer(daily_totals, customers, UNIFIED_ID, store_rows=True)
        .filter(col(UNIFIED_ID).isNotNull())
        .groupBy(UNIFIED_ID)
        .agg(
            datediff(lit(as_of).cast("date"), F.max("txn_date")).alias("recency_days"),
            sum_counts("n_transactions"),
            _count_distinct_low_cardinality("txn_date").alias("n_active_days"),
            _count_distinct_low_cardinality("channel").alias("n_channels"),
            _count_distinct_low_cardinality("source").alias("n_sources"),
            sum_money("net_amount"),
        )
    )


def standardize_features(features: DataFrame) -> DataFrame:
    """Compute z-scores of log-transformed recency, frequency and amount. Constant features score 0."""
    log_features = features.select(
        UNIFIED_ID,
        *(
            log1p(greatest(col(name).cast("double"), lit(0.0))).alias(z)
            for z, name in Z_SCORE_FEATURES.items()
        ),
    )
    log_features, observation = observe_metrics(
        log_features,
        **{f"{z}_mean": avg(z) for z in Z_SCORE_FEATURES},
        **{
            f"{z}_deviation": when(F.min(z) < F.max(z), stddev_samp(z))
            for z in Z_SCORE_FEATURES
        },
    )
    materialized = materialize(log_features, "features")

    def z_score(name: str) -> Column:
        mean = observation.get[f"{name}_mean"]
        stddev = observation.get[f"{name}_deviation"]
        return ((col(name) - mean) / stddev if stddev else lit(0.0)).alias(name)

    return materialized.select(UNIFIED_ID, *map(z_score, Z_SCORE_FEATURES))


def cluster_customers(features: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster customers by recency, frequency and amount (RFM), with a tolerance of 0.01 standard deviations."""
    return assign_clusters(
        standardize_features(features),
        UNIFIED_ID,
        array(*Z_SCORE_FEATURES),
        k,
        seed,
        tolerance=0.01,
    )
