"""Conform transactions from both sales systems to a common schema and attach unified keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    lower,
    trim,
    try_element_at,
)

from lakewright.functions.cleaning import first_matching_label, is_true
from lakewright.functions.dates import SQL_TIME, normalize_date
from lakewright.functions.money import sum_money, net_from_cents, net_of_discount
from lakewright.functions.text import lower_trimmed, source_key
from lakewright.operators.checks import require_matching_totals
from lakewright.operators.projection import union_all
from lakewright.operators.skew import lookup
from lakewright.plans.changes import f2, f3
from lakewright.plans.customers.resolution import UNIFIED_ID
from lakewright.plans.payments.cleaning import UNKNOWN_STATUS
from lakewright.plans.sales.products import PRODUCT_ID
from lakewright.sources.sinks import replace_parquet
from lakewright.sources.tables import read_tables
from lakewright.workspace import materialized, observe_metrics

TRANSACTION_TABLES = ("f2_transactions", "f2_changes", "f3_messages")

# Source-specific status codes (lowercased) and the formats F3 uses for sale timestamps.
F2_STATUSES = {"p": "paid", "n": "pending", "v": "voided"}
F3_STATUSES = {"settled": "paid", "open": "pending", "cancelled": "voided"}
F3_TIME_FORMATS = (SQL_TIME, "dd/MM/yyyy HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ssXXX")


def _normalize_status(column: str, status_mapping: Mapping[str, str]) -> Column:
    mapping_expr = create_map(
        *(lit(text) for pair in status_mapping.items() for text in pair)
    )
    return coalesce(
        try_element_at(mapping_expr, lower(trim(column))), lit(UNKNOWN_STATUS)
    ).alias("status")


def conform_f2(sales: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return sales.select(
        lit("f2").alias("source"),
        col("txn_id").cast("string").alias("source_txn_id"),
        col("customer_id").cast("string").alias("source_customer_id"),
        col("product_id").cast("string").alias("source_product_id"),
        col("sold_at").alias("occurred_at"),
        col("quantity").cast("bigint").alias("quantity"),
        net_of_discount(col("amount"), col("discount")).alias("net_amount"),
        lower_trimmed(col("channel")).alias("channel"),
        _normalize_status("status", F2_STATUSES),
        *extra_columns,
    )


def conform_f3(orders: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return orders.select(
        lit("f3").alias("source"),
        col("order_ref").alias("source_txn_id"),
        col("account").alias("source_customer_id"),
        col("sku").alias("source_product_id"),
        normalize_date(col("sold"), F3_TIME_FORMATS).alias("occurred_at"),
        col("units").alias("quantity"),
        net_from_cents(col("units"), col("unit_cents"), col("discount_cents")).alias(
            "net_amount"
        ),
        lower_trimmed(col("via")).alias("channel"),
        _normalize_status("state", F3_STATUSES),
        *extra_columns,
    )


def conform_transactions(
    snapshot: DataFrame, changes: DataFrame, parsed_messages: DataFrame
) -> DataFrame:
    """Return current transactions from both systems with a UTC timestamp, net amount, channel and status."""
    sales = f2.current_transactions(snapshot, changes)
    orders = f3.current_orders(parsed_messages)
    return conform_f2(sales).unionByName(conform_f3(orders))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot, changes, messages = read_tables(spark, data_dir, *TRANSACTION_TABLES)
    return conform_transactions(snapshot, changes, f3.parse_messages(messages))


def is_paid() -> Column:
    return col("status") == "paid"


def txn_date() -> Column:
    return col("occurred_at").cast("date").alias("txn_date")


def with_customer(
    df: DataFrame, crosswalk: DataFrame, *columns: str, store_rows: bool = False
) -> DataFrame:
    """Left join ``columns`` from the customer crosswalk. Unmatched customers get nulls."""
    keyed_df = df.withColumn(
        "record_key", source_key(col("source"), col("source_customer_id"))
    )
    customer_lookup = crosswalk.select("record_key", *columns)
    return lookup(
        keyed_df, customer_lookup, ["record_key"], store_rows=store_rows, hashed=True
    ).drop("record_key")


def with_product(
    df: DataFrame, crosswalk: DataFrame, *columns: str, store_rows: bool = False
) -> DataFrame:
    """Left join ``columns`` from the product crosswalk. Unmatched products get nulls."""
    product_lookup = crosswalk.select(
        "source", col("source_id").alias("source_product_id"), *columns
    )
    return lookup(
        df, product_lookup, ["source", "source_product_id"], store_rows=store_rows
    )


def attach_keys(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add unified customer and product IDs to materialized transactions without dropping or duplicating rows."""
    keyed_df = with_customer(
        with_product(transactions, products, PRODUCT_ID), customers, UNIFIED_ID
    )
    return keyed_df.select(
        "source",
        "source_txn_id",
        UNIFIED_ID,
        PRODUCT_ID,
        txn_date(),
        "quantity",
        "net_amount",
        "channel",
        "status",
    )


def reconciliation_measures() -> dict[str, Column]:
    """Return the aggregates used to reconcile two transaction tables."""
    return {"n_transactions": count("*"), "net_amount": sum_money("net_amount")}


def control_totals(transactions: DataFrame) -> dict[str, object]:
    return (
        transactions.agg(
            *(
                measure.alias(name)
                for name, measure in reconciliation_measures().items()
            )
        )
        .first()
        .asDict()
    )


def write_keyed_transactions(
    transactions: DataFrame, customers: DataFrame, products: DataFrame, output_path: str
) -> DataFrame:
    """Write the ``attach_keys`` result. Raise without writing if its row count or net total differs from the input."""
    keyed_df, observation = observe_metrics(
        attach_keys(transactions, customers, products), **reconciliation_measures()
    )
    with materialized(keyed_df) as staged_df:
        require_matching_totals(
            "keyed transactions", control_totals(transactions), observation.get
        )
        return replace_parquet(staged_df, output_path)


def get_master_ids(
    customers: DataFrame, accounts: DataFrame, products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return all customer and product IDs in each sales system's master data, with a deletion flag."""
    master_tables = (
        ("f2", "customer", customers, "customer_id", is_true(col("is_deleted"))),
        ("f3", "customer", accounts, "account_code", col("deleted_at").isNotNull()),
        ("f2", "product", products, "product_id", lit(False)),
        ("f3", "product", catalog, "sku", lit(False)),
    )
    return union_all(
        table.select(
            lit(source), lit(entity), col(key).cast("string"), is_deleted
        ).toDF("source", "entity", "source_id", "is_deleted")
        for source, entity, table, key, is_deleted in master_tables
    )


def find_orphan_keys(transactions: DataFrame, master_ids: DataFrame) -> DataFrame:
    """Return foreign keys that are null, or absent or deleted in ``master_ids``, with the affected net amount.

    Transactions are aggregated by ID before the join, so high-volume accounts do not cause skew.
    """
    join_keys = ["source", "entity", "source_id"]
    ids_by_entity = create_map(
        lit("customer"), "source_customer_id", lit("product"), "source_product_id"
    )
    totals_by_id = (
        transactions.select(
            "source", explode(ids_by_entity).alias("entity", "source_id"), "net_amount"
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("n_transactions"), sum_money("net_amount"))
    )
    is_deleted = col("is_deleted")
    orphan_conditions = {
        "missing": col("source_id").isNull(),
        "unknown": is_deleted.isNull(),
        "deleted": is_deleted,
    }
    return (
        totals_by_id.join(master_ids, join_keys, "left")
        .select(
            *join_keys,
            first_matching_label(orphan_conditions).alias("problem"),
            "n_transactions",
            "net_amount",
        )
        .filter(col("problem").isNotNull())
    )
