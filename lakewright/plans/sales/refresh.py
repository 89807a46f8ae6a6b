"""Daily incremental refresh: merge new bronze files into silver and recompute only the affected gold partitions.

The tables refreshed depend on the state of the lake. Transactions and the daily status mart are always updated.
Customers and the sales mart are updated once a full build has run, and the star schema once it has been built.

Each batch of files is recorded in the ledger before loading and marked finished after gold is updated. Every step
either skips a batch it has already applied or is idempotent, so the next run recovers from a failure at any point.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakewright.errors import TableMismatchError
from lakewright.functions.dates import is_on_dates
from lakewright.functions.money import sum_counts, sum_money
from lakewright.functions.text import source_key
from lakewright.operators.dedup import drop_deleted
from lakewright.operators.skew import among
from lakewright.plans.customers import incremental
from lakewright.plans.customers.resolution import UNIFIED_ID
from lakewright.plans.governance.lineage import LakeRun
from lakewright.plans.sales import lakehouse, silver, star
from lakewright.plans.sales.bronze import (
    bronze_name,
    get_batch_changes,
    read_changes,
    read_source_tables,
)
from lakewright.plans.sales.transactions import txn_date
from lakewright.sources.files import Folder
from lakewright.sources.ledger import Batch
from lakewright.sources.versioned import PartitionedTable
from lakewright.workspace import (
    cached,
    materialize,
    materialized,
    scratch_scope,
    run_concurrently,
)

DAILY_STATUS_PATH = "gold/daily_status"


def status_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of transaction totals per day, source system and status, partitioned by date."""
    schema = (
        "txn_date date, source string, status string, n_transactions bigint, quantity bigint, "
        "net_amount decimal(28,2)"
    )
    return PartitionedTable(
        spark, f"{root}/{DAILY_STATUS_PATH}", schema, col("txn_date")
    )


def _sum_status_totals(parts: DataFrame) -> DataFrame:
    """Sum partial totals in the status mart's schema, dropping groups whose measures are all zero."""
    totals = parts.groupBy("txn_date", "source", "status").agg(
        sum_counts("n_transactions"), sum_counts("quantity"), sum_money("net_amount")
    )
    return totals.filter(
        (col("n_transactions") != 0) | (col("quantity") != 0) | (col("net_amount") != 0)
    )


def _compute_status_deltas(versions: DataFrame) -> DataFrame:
    """Compute status mart deltas from transaction versions. A ``weight`` of -1 retracts a version."""
    weight = col("weight")
    weighted = drop_deleted(versions).withColumns(
        {name: col(name) * weight for name in ("quantity", "net_amount")}
    )
    return _sum_status_totals(
        weighted.select("*", txn_date(), weight.alias("n_transactions"))
    )


def _update_status(
    run: LakeRun, batch: Batch, txn_changes: DataFrame | None = None
) -> None:
    """Apply ``txn_changes`` if the status mart is one batch behind; otherwise recompute it, unless it is current."""
    mart = status_table(run.spark, run.root)
    progress = {"batch": batch.number}
    committed_batch = mart.version().progress.get("batch")
    if committed_batch == batch.number:
        return
    if txn_changes and committed_batch == batch.number - 1 and not batch.afresh:
        write_result = mart.merge(
            _compute_status_deltas(txn_changes), _sum_status_totals, progress
        )
    else:
        all_versions = silver.transaction_table(run.spark, run.root).read(
            repeatedly=True
        )
        write_result = mart.commit(
            _compute_status_deltas(all_versions.withColumn("weight", lit(1))),
            progress=progress,
        )
    run.record(
        DAILY_STATUS_PATH,
        [silver.TRANSACTIONS_PATH],
        mart.schema,
        write_result.n_written,
    )


def _update_customers(run: LakeRun, batch: Batch, changes: DataFrame) -> None:
    path = f"{run.root}/{silver.CUSTOMERS_PATH}"
    progress = {"batch": batch.number}
    table = incremental.record_table(run.spark, path)
    if table.version().progress != progress:
        n_written = incremental.apply_events(
            *read_source_tables(changes, run.root, ["crm_events"]), path, progress
        )
        run.record(
            silver.CUSTOMERS_PATH, [bronze_name("crm_events")], table.schema, n_written
        )


def _find_affected_dates(
    run: LakeRun, sales: DataFrame, txn_changes: DataFrame
) -> DataFrame:
    """Return the old and new dates of changed sales, plus all sale dates of records reassigned to another customer."""
    record_changes = incremental.record_table(
        run.spark, f"{run.root}/{silver.CUSTOMERS_PATH}"
    ).last_changes()
    reassigned = (
        record_changes.groupBy("record_key", UNIFIED_ID)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )
    buyer_dates = sales.select(
        source_key(col("source"), col("source_customer_id")).alias("record_key"),
        txn_date(),
    )
    with materialized(reassigned.select("record_key")) as reassigned:
        reassigned_dates = among(buyer_dates, reassigned).select("txn_date")
        return materialize(
            reassigned_dates.union(
                drop_deleted(txn_changes).select(txn_date())
            ).distinct(),
            "days",
        )


def _update_sales(
    run: LakeRun, txn_changes: DataFrame, schema: str, as_of: str
) -> None:
    """Stage the affected dates of the sales mart and the star schema, validating both before publishing either."""
    spark = run.spark
    tables = silver.read_silver(run.spark, run.root, repeatedly=True)
    dates = _find_affected_dates(run, tables.transactions, txn_changes)
    has_star = star.has_star(spark, run.root)
    with materialized(
        tables.transactions.filter(is_on_dates(col("occurred_at"), dates))
    ) as sales:
        customers = incremental.read_attributes(
            spark, f"{run.root}/{silver.CUSTOMERS_PATH}", repeatedly=has_star
        )
        mart, staged_star = run_concurrently(
            spark,
            lambda: lakehouse.stage_daily_sales(tables._replace(transactions=sales)),
            lambda: has_star
            and star.stage_star_update(tables, sales, customers, run.root, as_of),
        )
    run_concurrently(
        spark,
        lambda: run.publish(
            lakehouse.DAILY_SALES_PATH,
            mart,
            lakehouse.MART_INPUTS,
            schema,
            "txn_date",
            only=dates,
        ),
        lambda: has_star and star.publish_star(run, staged_star, schema, dates),
    )


def _load(
    spark: SparkSession,
    root: str,
    batch: Batch,
    bronze_changes: DataFrame,
    schema: str,
    as_of: str,
) -> None:
    changes = get_batch_changes(batch, bronze_changes)
    is_built = Folder(spark, root).exists(silver.CUSTOMERS_PATH)
    if batch.afresh and is_built:
        raise TableMismatchError(
            f"the full build of {root} did not finish; run it again before a refresh"
        )
    with LakeRun(spark, root, "daily_refresh") as run, scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: silver.load_transactions(run, changes, batch.number, batch.afresh),
            lambda: is_built and _update_customers(run, batch, changes),
        )
        with cached(
            silver.transaction_table(spark, root).last_changes()
        ) as txn_changes:
            run_concurrently(
                spark,
                lambda: _update_status(run, batch, txn_changes),
                lambda: is_built and _update_sales(run, txn_changes, schema, as_of),
            )
        silver.bronze_ledger(spark, root).finish(batch)


def refresh_lakehouse(
    spark: SparkSession,
    root: str,
    schema: str,
    until: str | None = None,
    as_of: str | None = None,
) -> bool:
    """Load all unprocessed bronze data received before ``until``, regardless of its age.

    Tables are published in ``schema``, and customer ages are computed on ``as_of`` (default: today). The first run on
    a lake also loads the F2 snapshot. Returns whether there was anything to load; if not, no table changes.
    """
    ledger = silver.bronze_ledger(spark, root)
    bronze_changes = read_changes(spark, root)
    has_loaded = False
    for batch in ledger.due(bronze_changes, until):
        _load(spark, root, batch, bronze_changes, schema, as_of or str(date.today()))
        has_loaded = True
    last_batch = ledger.batches()[-1]
    if status_table(spark, root).version().progress != {"batch": last_batch.number}:
        with LakeRun(spark, root, "daily_refresh") as run, scratch_scope(spark):
            _update_status(run, last_batch)
    return has_loaded
