"""Sales jobs that read a directory of raw tables and write their output to scratch directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakewright.operators.projection import union_all
from lakewright.plans.customers.contacts import read_records
from lakewright.plans.customers.resolution import (
    get_customer_attributes,
    assign_unified_ids,
)
from lakewright.plans.sales import marts, products, refresh, star, transactions
from lakewright.plans.sales.bronze import land_sources
from lakewright.plans.sales.lakehouse import build_lakehouse
from lakewright.plans.sales.silver import build_silver
from lakewright.sources.catalog import publish_table
from lakewright.sources.sinks import replace_parquet
from lakewright.sources.tables import read_table, read_tables
from lakewright.workspace import (
    materialize,
    scratch_folder,
    scratch_schema,
    run_concurrently,
)

# The day after the last business date, and the cutoff dates between runs of the incremental refresh queries.
AS_OF = "2024-07-01"
REFRESH_CUTOFFS = ("2024-06-29", "2024-06-30")


def product_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the crosswalk from the listings of both catalogs to unified products."""
    catalogs = read_tables(spark, data_dir, *products.PRODUCT_TABLES)
    return products.write_products(*catalogs, scratch_folder(spark, "products"))


def product_fuzzy_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unified products in the same category whose names differ by one edit, which exact matching misses."""
    return products.find_fuzzy_duplicates(
        products.build_unified_catalog(products.read_product_crosswalk(spark, data_dir))
    )


def transactions_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table of both systems' current transactions, conformed to a common schema."""
    return replace_parquet(
        transactions.read_transactions(spark, data_dir),
        scratch_folder(spark, "transactions"),
    )


def transactions_attach_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the silver transactions with unified customer and product ids."""
    return transactions.write_keyed_transactions(
        *build_silver(spark, data_dir), scratch_folder(spark, "keyed")
    )


def transactions_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids referenced by transactions but missing from the master data."""
    master_tables = read_tables(
        spark, data_dir, "f2_customers", "f3_accounts", *products.PRODUCT_TABLES
    )
    return transactions.find_orphan_keys(
        transactions.read_transactions(spark, data_dir),
        transactions.get_master_ids(*master_tables),
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return the transaction fact table joined to its four dimensions."""
    return star.read_star(spark, star.build_scratch_star(spark, data_dir, AS_OF))


def gold_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a SQL table of paid sales by month, category and channel, including all subtotals."""
    sales = transactions.read_transactions(spark, data_dir)
    cube = marts.revenue_cube(sales, products.read_product_crosswalk(spark, data_dir))
    return publish_table(
        cube,
        scratch_folder(spark, "revenue-cube"),
        f"{scratch_schema('gold')}.revenue_cube",
    )


def revenue_by_segment_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly paid sales by each buyer's segment at the time of sale."""
    paid_sales = transactions.read_transactions(spark, data_dir).filter(
        transactions.is_paid()
    )
    projected = paid_sales.select(
        "source", "source_customer_id", "occurred_at", "net_amount", "status"
    )
    sales, customers = run_concurrently(
        spark,
        lambda: materialize(projected),
        lambda: assign_unified_ids(read_records(spark, data_dir)),
    )
    return marts.revenue_by_segment(
        sales, customers, read_table(spark, data_dir, "crm_events")
    )


def lakehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales mart after bronze, silver and gold are built from nothing."""
    return build_lakehouse(
        spark, data_dir, scratch_folder(spark, "lake"), scratch_schema("gold")
    )


def lakehouse_daily_refresh(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = REFRESH_CUTOFFS
) -> DataFrame:
    """Run one refresh per cutoff and a final one for the remaining data, then return the daily status mart."""
    root = scratch_folder(spark, "lake")
    schema = scratch_schema("gold")
    land_sources(spark, data_dir, root, transactions.TRANSACTION_TABLES)
    for until in (*cutoffs, None):
        refresh.refresh_lakehouse(spark, root, schema, until)
    return refresh.status_table(spark, root).read()


def lakehouse_gold_refresh(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = REFRESH_CUTOFFS
) -> DataFrame:
    """Snapshot the sales mart and the star schema's paid sales after a build to the first cutoff and each refresh."""
    root = scratch_folder(spark, "lake")
    schema = scratch_schema("gold")
    snapshots = []
    for run_no, until in enumerate((*cutoffs, None), 1):
        if run_no == 1:
            build_lakehouse(spark, data_dir, root, schema, until)
            star.build_lake_star(spark, root, schema, AS_OF)
        else:
            refresh.refresh_lakehouse(spark, root, schema, until, AS_OF)
        paid_sales = star.read_star(spark, schema).filter(transactions.is_paid())
        by_segment = marts.aggregate_sales(paid_sales, "txn_date", "segment")
        tables = {
            "daily_sales": spark.table(f"{schema}.daily_sales"),
            "star": by_segment,
        }
        snapshot = union_all(
            df.withColumn("gold_table", lit(name)) for name, df in tables.items()
        )
        snapshots.append(
            materialize(snapshot.withColumn("run_no", lit(run_no)), "gold")
        )
    keys = ["run_no", "gold_table", "txn_date", "category", "segment"]
    return union_all(snapshots).select(
        *keys, "n_transactions", "n_customers", "n_products", "quantity", "net_amount"
    )


def sales_by_demographics(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Aggregate customers and paid sales by age band on ``as_of``, gender and city."""
    crosswalk = assign_unified_ids(read_records(spark, data_dir))
    schema = scratch_schema("gold")
    customers = get_customer_attributes(
        read_table(spark, data_dir, "crm_events"), crosswalk
    )
    star.publish_customers(customers, scratch_folder(spark, "lake"), schema, as_of)
    return marts.aggregate_by_demographics(
        transactions.read_transactions(spark, data_dir), crosswalk, schema
    )
