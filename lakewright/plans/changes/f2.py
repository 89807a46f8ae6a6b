"""CDC for the F2 sales system, which provides a transaction snapshot and a log of later full-row changes.

Only ``lsn``, the log sequence number, reliably orders a transaction's changes. Commit timestamps can
tie, and changes can arrive late, out of order or duplicated.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from lakewright.functions.cleaning import first_matching_label, is_true
from lakewright.functions.dates import timestamp_ntz_literal, month_start
from lakewright.functions.money import sum_money, net_of_discount
from lakewright.operators.dedup import drop_deleted, deduplicate_by_max
from lakewright.operators.projection import union_all
from lakewright.operators.sequences import integer_bucket, with_previous
from lakewright.operators.skew import lookup
from lakewright.sources.replica import Period, Replica, extract
from lakewright.sources.sinks import replace_parquet
from lakewright.sources.tables import SCHEMAS
from lakewright.sources.versioned import KeyedTable
from lakewright.workspace import materialize

SALE_COLUMNS = (
    "customer_id",
    "product_id",
    "sold_at",
    "quantity",
    "amount",
    "discount",
    "channel",
    "status",
)
TRANSACTION_COLUMNS = ("txn_id", *SALE_COLUMNS)
PRODUCT_COLUMNS = ("product_name", "category")


def _is_delete() -> Column:
    return col("op") == "d"


def snapshot_versions(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to row versions that sort before every change."""
    return snapshot.select(
        "txn_id",
        *SALE_COLUMNS,
        lit(None).cast("bigint").alias("last_lsn"),
        lit(False).alias("is_deleted"),
    )


def change_versions(changes: DataFrame) -> DataFrame:
    """Convert changes to row versions. Deletes become tombstones with null values."""
    is_upsert = ~_is_delete()
    return changes.select(
        "txn_id",
        *(when(is_upsert, col(name)).alias(name) for name in SALE_COLUMNS),
        col("lsn").alias("last_lsn"),
        _is_delete().alias("is_deleted"),
    )


def current_transactions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest version of each transaction with its ``last_lsn``, excluding deleted transactions."""
    versions = snapshot_versions(snapshot).unionByName(change_versions(changes))
    return drop_deleted(deduplicate_by_max(versions, ["txn_id"], ["last_lsn"]))


def transaction_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the transaction table. Tombstones are retained so late updates cannot restore deleted rows."""
    schema = f"{SCHEMAS['f2_transactions']}, last_lsn bigint, is_deleted boolean"
    return KeyedTable(spark, table_path, schema, ["txn_id"], ["last_lsn"])


def merge_changes(snapshot: DataFrame, changes: DataFrame, table_path: str) -> None:
    """Upsert changes into the table at ``table_path``, initializing it from the snapshot if it does not exist.

    The merge is atomic and idempotent: readers see the previous version until it commits, and replays have no effect.
    """
    table = transaction_table(changes.sparkSession, table_path)
    updates = change_versions(changes)
    if not table.version().number:
        updates = updates.unionByName(snapshot_versions(snapshot))
    table.upsert(updates)
    table.compact()


def audit_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Classify each change by its actual effect on the transaction, and list the changed columns."""
    sale = struct(*SALE_COLUMNS)
    deduped = changes.select(
        "lsn", "txn_id", "committed_at", when(~_is_delete(), sale).alias("after")
    ).distinct()
    lagged = with_previous(
        deduped, "txn_id", "lsn", integer_bucket(changes, "lsn"), ["lsn", "after"]
    )

    # Only a transaction's first change needs the snapshot. Later changes use the previous LSN as their
    # join key to avoid skew, as all changes to a hot transaction would otherwise go to one task.
    is_first = col("previous").isNull()
    baseline = snapshot.select(col("txn_id").alias("snapshot_id"), sale.alias("origin"))
    joined = lagged.join(
        baseline,
        (coalesce("previous.lsn", "txn_id") == col("snapshot_id")) & is_first,
        "left",
    )
    row_images = joined.withColumn("before", coalesce("previous.after", "origin"))

    before, after = col("before"), col("after")
    effects = {
        "update": before != after,
        "insert": before.isNull() & after.isNotNull(),
        "delete": before.isNotNull() & after.isNull(),
    }
    changed = array_compact(
        array(
            *(
                when(~before[name].eqNullSafe(after[name]), name)
                for name in SALE_COLUMNS
            )
        )
    )
    return row_images.select(
        "lsn",
        "txn_id",
        "committed_at",
        col("previous.lsn").alias("previous_lsn"),
        first_matching_label(effects).otherwise("no_change").alias("effect"),
        when(effects["update"], changed).otherwise(array()).alias("changed_columns"),
    )


def restate_months(
    snapshot: DataFrame, changes: DataFrame, close_dates: Sequence[str]
) -> DataFrame:
    """Compute monthly sales as of the start of each date in ``close_dates``.

    A single aggregation selects each transaction's version for every date, so the log is shuffled only once.
    """
    sale = struct(
        month_start(col("sold_at")).alias("month_start"),
        net_of_discount(col("amount"), col("discount")).alias("net_amount"),
    )
    versions = union_all([snapshot, changes]).withColumn(
        "sale", when(~is_true(_is_delete()), sale)
    )

    def get_sale_as_of(close_date: str) -> Column:
        is_before_close = ~is_true(
            col("committed_at") >= timestamp_ntz_literal(close_date)
        )
        latest = max_by("sale", when(is_before_close, struct("lsn")))
        return struct(lit(close_date).cast("date").alias("as_of"), latest.alias("sale"))

    states = (
        versions.groupBy("txn_id")
        .agg(array(*map(get_sale_as_of, close_dates)).alias("states"))
        .select(inline("states"))
    )
    sales = states.filter(col("sale").isNotNull()).select("as_of", "sale.*")
    return sales.groupBy("as_of", "month_start").agg(
        count("*").alias("n_transactions"), sum_money("net_amount")
    )


def extract_period(
    replica: Replica,
    bronze_dir: str,
    start: datetime,
    end: datetime,
    columns: Sequence[str] = TRANSACTION_COLUMNS,
    product_columns: Sequence[str] = PRODUCT_COLUMNS,
) -> DataFrame:
    """Extract a period's sales, enriched with product columns, to that period's partition in ``bronze_dir``.

    Each source table is read once, for only the required columns and rows. Rerunning a period overwrites it.
    """
    required_columns = list(dict.fromkeys([*columns, "product_id"]))
    sales = extract(
        replica, "f2_transactions", required_columns, Period("sold_at", start, end)
    )
    products = materialize(
        extract(replica, "f2_products", ["product_id", *product_columns]), "products"
    )
    enriched = lookup(sales, products, ["product_id"], store_rows=True).select(
        *columns, *product_columns
    )
    return replace_parquet(
        enriched, f"{bronze_dir}/period={start:%Y%m%dT%H%M%S}-{end:%Y%m%dT%H%M%S}"
    )
