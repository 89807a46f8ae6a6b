"""The full build of the lakehouse: the CRM and both sales systems, through bronze and silver to gold.

Every silver and gold table is fully overwritten from its upstream layer, so the build is idempotent and can be
rerun after a failure in any layer. Each layer is read back from storage, which also truncates the Spark lineage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewright.functions.money import sum_counts, sum_money
from lakewright.operators.checks import require_matching_totals
from lakewright.operators.skew import gather_partitions
from lakewright.plans.changes.f3 import parse_messages
from lakewright.plans.customers.contacts import CUSTOMER_TABLES
from lakewright.plans.customers.incremental import RECORD_SCHEMA, build_crosswalk
from lakewright.plans.governance.lineage import LakeRun
from lakewright.plans.sales import silver, star
from lakewright.plans.sales.bronze import (
    bronze_name,
    get_batch_changes,
    land_sources,
    read_changes,
    read_source_tables,
)
from lakewright.plans.sales.marts import daily_sales
from lakewright.plans.sales.products import (
    PRODUCT_TABLES,
    build_unified_catalog,
    unify_products,
)
from lakewright.plans.sales.transactions import (
    TRANSACTION_TABLES,
    attach_keys,
    conform_transactions,
    control_totals,
    is_paid,
)
from lakewright.workspace import (
    materialize,
    observe_metrics,
    scratch_scope,
    run_concurrently,
)

DAILY_SALES_PATH = "gold/daily_sales"
MART_INPUTS = (
    silver.TRANSACTIONS_PATH,
    silver.CUSTOMERS_PATH,
    silver.PRODUCT_CROSSWALK_PATH,
)


def _load_customers(run: LakeRun, changes: DataFrame, batch: int) -> None:
    tables = read_source_tables(changes, run.root, CUSTOMER_TABLES)
    write_result = build_crosswalk(
        *tables, f"{run.root}/{silver.CUSTOMERS_PATH}", {"batch": batch}
    )
    run.record(
        silver.CUSTOMERS_PATH,
        list(map(bronze_name, CUSTOMER_TABLES)),
        RECORD_SCHEMA,
        write_result.n_written,
    )


def _load_products(run: LakeRun, changes: DataFrame) -> None:
    listings = unify_products(*read_source_tables(changes, run.root, PRODUCT_TABLES))
    crosswalk = run.write(
        silver.PRODUCT_CROSSWALK_PATH, listings, list(map(bronze_name, PRODUCT_TABLES))
    )
    run.write(
        silver.PRODUCTS_PATH,
        build_unified_catalog(crosswalk),
        [silver.PRODUCT_CROSSWALK_PATH],
    )


def stage_daily_sales(tables: silver.SilverTables) -> DataFrame:
    """Stage the daily sales mart for a date-partitioned write. Raises if its totals do not reconcile with silver."""
    mart, observation = observe_metrics(
        daily_sales(attach_keys(*tables), build_unified_catalog(tables.products)),
        n_transactions=sum_counts("n_transactions"),
        net_amount=sum_money("net_amount"),
    )
    staged_mart, expected_totals = run_concurrently(
        mart.sparkSession,
        lambda: materialize(mart, "mart"),
        lambda: control_totals(tables.transactions.filter(is_paid())),
    )
    require_matching_totals("daily sales mart", expected_totals, observation.get)
    return gather_partitions(staged_mart, "txn_date")


def build_from_bronze(
    spark: SparkSession, root: str, schema: str, until: str | None = None
) -> DataFrame:
    """Build silver and ``schema.daily_sales`` from what the lake's bronze received before ``until``.

    A star that the lake already has is rebuilt too, since later refreshes only bring it their own changes.
    """
    with LakeRun(spark, root, "full_build") as run, scratch_scope(spark):
        ledger = silver.bronze_ledger(spark, root)
        bronze_changes = read_changes(spark, root)
        batch = ledger.open_batch(bronze_changes, until, afresh=True)
        changes = get_batch_changes(batch, bronze_changes)
        run_concurrently(
            spark,
            lambda: _load_customers(run, changes, batch.number),
            lambda: _load_products(run, changes),
            lambda: silver.load_transactions(run, changes, batch.number, afresh=True),
        )
        validated_mart = stage_daily_sales(silver.read_silver(spark, root))
        mart = run.publish(
            DAILY_SALES_PATH, validated_mart, MART_INPUTS, schema, "txn_date"
        )
        if star.has_star(spark, root):
            star.build_lake_star(spark, root, schema, str(date.today()))
        ledger.finish(batch)
        return mart


def build_lakehouse(
    spark: SparkSession, sources: str, root: str, schema: str, until: str | None = None
) -> DataFrame:
    """Land the raw tables in ``sources``, build the lake under ``root``, and give ``schema.daily_sales``."""
    land_sources(spark, sources, root)
    return build_from_bronze(spark, root, schema, until)


def replay_transactions(
    spark: SparkSession, root: str, name: str = "silver/replayed_transactions"
) -> DataFrame:
    """Reprocess bronze transactions with the current logic into a separate table, without reading source systems."""
    with LakeRun(spark, root, "bronze_replay") as run:
        snapshot, change_log, messages = read_source_tables(
            read_changes(spark, root), root, TRANSACTION_TABLES
        )
        sales = conform_transactions(snapshot, change_log, parse_messages(messages))
        return run.write(name, sales, list(map(bronze_name, TRANSACTION_TABLES)))
