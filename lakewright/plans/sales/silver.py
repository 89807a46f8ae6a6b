"""Silver-layer inputs for gold jobs, read from the lake or built directly from raw tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakewright.operators.dedup import drop_deleted
from lakewright.operators.projection import union_all
from lakewright.plans.changes import f2, f3
from lakewright.plans.customers.contacts import read_records
from lakewright.plans.customers.incremental import read_crosswalk
from lakewright.plans.customers.resolution import assign_unified_ids
from lakewright.plans.governance.lineage import LakeRun
from lakewright.plans.sales.bronze import bronze_name, read_source_tables
from lakewright.plans.sales.products import read_product_crosswalk
from lakewright.plans.sales.transactions import (
    TRANSACTION_TABLES,
    conform_f2,
    conform_f3,
    read_transactions,
)
from lakewright.sources.ledger import FileLedger
from lakewright.sources.versioned import KeyedTable
from lakewright.streaming.changes import DEAD_LETTER_SCHEMA
from lakewright.workspace import materialize, materialized, run_concurrently

# Input paths for gold jobs, relative to the lake root. Also used as dataset names in the lineage log.
TRANSACTIONS_PATH = "silver/transactions"
DEAD_LETTERS_PATH = "silver/f3_dead_letters"
CUSTOMERS_PATH = "silver/customers"
PRODUCTS_PATH = "silver/products"
PRODUCT_CROSSWALK_PATH = "silver/product_crosswalk"


class SilverTables(NamedTuple):
    """Materialized transactions and their customer and product crosswalks."""

    transactions: DataFrame
    customers: DataFrame
    products: DataFrame


def bronze_ledger(spark: SparkSession, root: str) -> FileLedger:
    """Return the ledger of bronze files loaded into silver. Each table's progress records its last applied batch."""
    return FileLedger(spark, f"{root}/metadata/loaded")


def transaction_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of latest transaction versions. Tombstones are retained so late changes cannot undo deletes."""
    schema = (
        "source string, source_txn_id string, source_customer_id string, source_product_id string, "
        "occurred_at timestamp_ntz, quantity bigint, net_amount decimal(18,2), channel string, status string, "
        "is_deleted boolean, lsn bigint, shard bigint, log_offset bigint"
    )
    return KeyedTable(
        spark,
        f"{root}/{TRANSACTIONS_PATH}",
        schema,
        ["source", "source_txn_id"],
        f3.VERSION_ORDER,
    )


def dead_letter_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{root}/{DEAD_LETTERS_PATH}",
        DEAD_LETTER_SCHEMA,
        f3.MESSAGE_KEYS,
        ["received_at"],
    )


def read_current_transactions(
    spark: SparkSession, root: str, repeatedly: bool = False
) -> DataFrame:
    return drop_deleted(transaction_table(spark, root).read(repeatedly)).drop(
        *f3.VERSION_ORDER
    )


def load_transactions(
    run: LakeRun, changes: DataFrame, batch_id: int, afresh: bool
) -> None:
    """Upsert a batch of bronze ``changes`` into the transactions table and dead-letter invalid messages.

    With ``afresh``, rebuild both tables starting from the F2 snapshot. Skip any table that already applied the batch.
    """
    lake_args = run.spark, run.root
    tables = {
        TRANSACTIONS_PATH: transaction_table(*lake_args),
        DEAD_LETTERS_PATH: dead_letter_table(*lake_args),
    }
    snapshot, change_log, messages = read_source_tables(
        changes, run.root, TRANSACTION_TABLES
    )
    f2_versions = union_all(
        [f2.change_versions(change_log), *[f2.snapshot_versions(snapshot)] * afresh]
    )

    def write_table(name: str, df: DataFrame, *sources: str) -> None:
        table = tables[name]
        progress = {"batch": batch_id}
        if table.version().progress != progress:
            if not afresh:
                table.compact()
            result = (
                table.replace(df, progress) if afresh else table.upsert(df, progress)
            )
            run.record(
                name, list(map(bronze_name, sources)), table.schema, result.n_written
            )

    with materialized(f3.parse_messages(messages)) as parsed_messages:
        versions = [
            conform_f2(f2_versions, "is_deleted", col("last_lsn").alias("lsn")),
            conform_f3(
                f3.order_versions(parsed_messages), "is_deleted", *f3.VERSION_ORDER
            ),
        ]
        run_concurrently(
            run.spark,
            lambda: write_table(
                TRANSACTIONS_PATH, union_all(versions), *TRANSACTION_TABLES
            ),
            lambda: write_table(
                DEAD_LETTERS_PATH, f3.dead_letters(parsed_messages), "f3_messages"
            ),
        )


def read_silver(
    spark: SparkSession, root: str, repeatedly: bool = False
) -> SilverTables:
    """Read the silver tables from the lake at ``root``. See ``KeyedTable.read`` for ``repeatedly``."""
    customers = read_crosswalk(spark, f"{root}/{CUSTOMERS_PATH}", repeatedly)
    products = spark.read.parquet(f"{root}/{PRODUCT_CROSSWALK_PATH}")
    return SilverTables(
        read_current_transactions(spark, root, repeatedly), customers, products
    )


def build_silver(spark: SparkSession, data_dir: str) -> SilverTables:
    """Build the silver tables concurrently from the raw tables in ``data_dir``, writing to scratch directories."""
    return SilverTables(
        *run_concurrently(
            spark,
            lambda: materialize(read_transactions(spark, data_dir), "transactions"),
            lambda: assign_unified_ids(read_records(spark, data_dir)),
            lambda: read_product_crosswalk(spark, data_dir),
        )
    )
