"""Governance jobs that read a directory of raw tables. Any output is written to scratch folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakewright.operators.dedup import drop_deleted
from lakewright.operators.projection import union_all
from lakewright.plans.customers.crm import PROFILE_COLUMNS, get_latest_versions
from lakewright.plans.governance import gold_views, lineage, masking
from lakewright.plans.governance.statistics import record_statistics
from lakewright.plans.sales.bronze import SOURCE_TABLES
from lakewright.plans.sales.lakehouse import build_lakehouse
from lakewright.plans.sales.queries import AS_OF
from lakewright.plans.sales.refresh import refresh_lakehouse
from lakewright.plans.sales.star import build_scratch_star
from lakewright.sources.tables import read_table, read_tables
from lakewright.workspace import scratch_folder, scratch_schema


def crm_masked_views(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Publish a masked view of current CRM customers for each user group and return the union of the views."""
    latest_versions = get_latest_versions(
        read_table(spark, data_dir, "crm_events"), [*PROFILE_COLUMNS, "social_id"]
    )
    views = masking.publish_masked_views(
        drop_deleted(latest_versions),
        masking.CRM_POLICY,
        secret or masking.get_masking_secret(spark),
        scratch_folder(spark, "masked"),
        scratch_schema("crm"),
    )
    return union_all(
        view.select(lit(group).alias("user_group"), "*")
        for group, view in views.items()
    )


def gold_masked_views(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Publish a masked view of the gold sales star schema for each user group and return the union of the views."""
    secret = secret or masking.get_masking_secret(spark)
    schema = build_scratch_star(spark, data_dir, AS_OF)
    folder = scratch_folder(spark, "tokens")
    views = gold_views.publish_gold_views(
        spark, schema, gold_views.SALES_POLICY, secret, folder
    )
    return union_all(
        view.withColumn("user_group", lit(group)) for group, view in views.items()
    ).select(
        *(
            "user_group",
            "source",
            "source_txn_id",
            "txn_date",
            "customer_unified_id",
            "customer_token",
            "segment",
        ),
        *(
            "product_unified_id",
            "category_key",
            "channel",
            "status",
            "quantity",
            "net_amount",
            "amount_band",
        ),
    )


def payment_instruments_mask(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Mask card and bank account numbers for display, adding a token for detecting shared numbers."""
    customers, accounts = read_tables(spark, data_dir, "f2_customers", "f3_accounts")
    secret = secret or masking.get_masking_secret(spark)
    return masking.mask_instruments(
        customers, accounts, secret, scratch_folder(spark, "instruments")
    )


def catalog_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, null count and approximate distinct count of each column in the lakehouse source tables."""
    tables = {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}
    return record_statistics(tables, scratch_folder(spark, "statistics")).drop(
        "data_type", "measured_at", "run_id"
    )


def lake_lineage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, a full build and a refresh, and return each write's run, inputs, schema, row count and sources."""
    root = scratch_folder(spark, "lake")
    schema = scratch_schema("gold")
    build_lakehouse(spark, data_dir, root, schema, until=AS_OF)
    refresh_lakehouse(spark, root, schema)
    lineage_log = lineage.read_lineage_log(spark, root)
    run_columns = ("run_id", "job", "started_at", "finished_at", "outcome")
    return lineage_log.join(
        lineage.trace_sources(lineage_log), "table_name", "left"
    ).select(
        *run_columns,
        "table_name",
        "inputs",
        "sources",
        "schema_version",
        "table_schema",
        "n_rows",
    )
