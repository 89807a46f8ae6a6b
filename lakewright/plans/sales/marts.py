"""Gold aggregates of the unified transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    grouping_id,
    lit,
    when,
)

from lakewright.functions.dates import SECONDS_PER_HOUR, month_start, time_bucket
from lakewright.functions.money import TOTAL_TYPE, sum_counts, sum_money
from lakewright.functions.text import source_key
from lakewright.operators.sequences import as_of
from lakewright.operators.skew import lookup
from lakewright.plans.customers.crm import get_segment_states
from lakewright.plans.customers.resolution import UNIFIED_ID
from lakewright.plans.sales.products import PRODUCT_ID
from lakewright.plans.sales.transactions import is_paid, with_customer, with_product
from lakewright.sources.catalog import quoted
from lakewright.workspace import materialize


def _transaction_count() -> Column:
    return count("*").alias("n_transactions")


def _sales_totals() -> list[Column]:
    return [sum_counts("quantity"), sum_money("net_amount")]


def aggregate_sales(paid_sales: DataFrame, *keys: str) -> DataFrame:
    """Compute transaction count, distinct customers and products, quantity and net amount per group.

    Grouping sets pre-aggregate sales per customer and per product in one shuffle, and those rows are then counted.
    Unlike collecting sets of ids, plain sums need no sort and keep row size independent of group size.
    """
    grouped = paid_sales.groupingSets(
        [[*keys, UNIFIED_ID], [*keys, PRODUCT_ID]], *keys, UNIFIED_ID, PRODUCT_ID
    )
    subtotals = grouped.agg(
        _transaction_count(),
        *_sales_totals(),
        (grouping(PRODUCT_ID) == 0).alias("is_product"),
    )
    product_measures = {
        name: when(col("is_product"), col(name))
        for name in ("n_transactions", "quantity", "net_amount")
    }
    counts = count(UNIFIED_ID).alias("n_customers"), count(PRODUCT_ID).alias(
        "n_products"
    )
    return (
        subtotals.withColumns(product_measures)
        .groupBy(*keys)
        .agg(sum_counts("n_transactions"), *counts, *_sales_totals())
    )


def daily_sales(keyed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate paid sales by day and category. A customer who buys in both systems is counted once."""
    categories = catalog.select(PRODUCT_ID, col("category_key").alias("category"))
    return aggregate_sales(
        lookup(keyed.filter(is_paid()), categories, [PRODUCT_ID]),
        "txn_date",
        "category",
    )


def aggregate_by_demographics(
    transactions: DataFrame, customers: DataFrame, schema: str
) -> DataFrame:
    """Aggregate customers and paid sales by ten-year age band, gender and city, using ``schema.dim_customer``.

    Sales are pre-aggregated per buyer before the dimension join. Sales with no known buyer fall in the null group.
    """
    accounts = transactions.filter(is_paid()).groupBy("source", "source_customer_id")
    accounts = accounts.agg(_transaction_count(), sum_money("net_amount"))
    buyers = with_customer(accounts, customers, UNIFIED_ID, store_rows=True).groupBy(
        UNIFIED_ID
    )
    return transactions.sparkSession.sql(
        f"""
        SELECT age - age % 10 AS age_band, gender, city,
            count(c.{UNIFIED_ID}) AS n_customers, count(b.{UNIFIED_ID}) AS n_buyers,
            coalesce(sum(n_transactions), 0) AS n_transactions,
            CAST(coalesce(sum(net_amount), 0) AS {TOTAL_TYPE}) AS net_amount
        FROM (SELECT * FROM {quoted(schema)}.dim_customer WHERE {UNIFIED_ID} IS NOT NULL) c
        FULL JOIN {{buyers}} b ON c.{UNIFIED_ID} = b.{UNIFIED_ID}
        GROUP BY ALL
        """,
        buyers=buyers.agg(sum_counts("n_transactions"), sum_money("net_amount")),
    )


def revenue_cube(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube of paid sales by month, category and channel, including all subtotals.

    ``rolled_up`` is the grouping id, a bitmask of the rolled-up dimensions: month (4), category (2) and channel (1).
    Sales are pre-aggregated per listing, so neither the join nor the eight grouping sets process single transactions.
    """
    listing_totals = (
        transactions.filter(is_paid())
        .groupBy(
            "source",
            "source_product_id",
            month_start(col("occurred_at")).alias("month_start"),
            "channel",
        )
        .agg(_transaction_count(), *_sales_totals())
    )
    cube = (
        with_product(
            listing_totals, products, PRODUCT_ID, "category_key", store_rows=True
        )
        .withColumnRenamed("category_key", "category")
        .cube("month_start", "category", "channel")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            sum_counts("n_transactions"),
            count_distinct(PRODUCT_ID).alias("n_products"),
            *_sales_totals(),
        )
    )
    return cube.select(
        "rolled_up", *(name for name in cube.columns if name != "rolled_up")
    )


def revenue_by_segment(
    transactions: DataFrame, customers: DataFrame, crm_events: DataFrame
) -> DataFrame:
    """Aggregate materialized paid sales by month and the buyer's CRM segment at the time of sale (null if none)."""
    paid_sales = transactions.filter(is_paid() & col("occurred_at").isNotNull()).select(
        "source", "source_customer_id", col("occurred_at").alias("moment"), "net_amount"
    )
    sales = (
        with_customer(paid_sales, customers, UNIFIED_ID)
        .groupBy(UNIFIED_ID, "moment")
        .agg(_transaction_count(), sum_money("net_amount"))
    )
    segments = get_segment_states(crm_events).select(
        source_key(lit("f1"), col("crm_id")).alias(UNIFIED_ID),
        col("updated_at").alias("moment"),
        "state.segment",
    )
    hour_bucket = time_bucket(col("moment"), SECONDS_PER_HOUR)
    n_customers = count_distinct(UNIFIED_ID).alias("n_customers")
    return (
        as_of(materialize(sales, "sales"), segments, UNIFIED_ID, "moment", hour_bucket)
        .groupBy(month_start(col("moment")).alias("month_start"), "segment")
        .agg(sum_counts("n_transactions"), n_customers, sum_money("net_amount"))
    )
