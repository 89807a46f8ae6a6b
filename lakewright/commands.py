"""Job entry points for schedulers. Each takes paths and settings and may return a DataFrame to display.

Each public function is a ``lakewright`` subcommand, and its parameters define the command-line arguments.
"""

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, trim

from lakewright.functions.dates import timestamp_ntz_literal
from lakewright.plans.changes import f2
from lakewright.plans.customers import crm_api
from lakewright.plans.governance import gold_views, masking
from lakewright.plans.governance.lineage import LakeRun, read_lineage_log
from lakewright.plans.landing.bronze import load_csv_files
from lakewright.plans.landing.diagnosis import profile_landing_zone
from lakewright.plans.payments import publishing, summary
from lakewright.plans.sales import bronze as lake_bronze
from lakewright.plans.sales import gold, lakehouse, refresh
from lakewright.plans.stations import feed
from lakewright.plans.stations import history as station_history
from lakewright.queries import get_all_queries
from lakewright.sources.replica import JdbcReplica, ParquetReplica
from lakewright.sources.sinks import append_parquet, replace_parquet
from lakewright.sources.tables import SCHEMAS
from lakewright.sources.web import http_transport
from lakewright.streaming.changes import LOGS, stream_to_bronze
from lakewright.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)


def _read_raw_payments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["payments_raw"]).parquet(path)


def profile_landing(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Inventory a landing zone and profile its CSV files, writing to OUTPUT/objects and OUTPUT/columns."""
    profile = profile_landing_zone(spark, landing)
    replace_parquet(profile.objects, f"{output}/objects")
    return replace_parquet(profile.columns, f"{output}/columns")


def load_csv(
    spark: SparkSession, landing: str, bronze: str, strict: bool = False
) -> DataFrame:
    """Load complete records from landed CSV files into BRONZE/records and malformed ones into BRONZE/quarantine."""
    return load_csv_files(spark, landing, bronze, strict)


def publish_summary(
    spark: SparkSession, landing: str, output: str, table: str, strict: bool = False
) -> DataFrame:
    """Aggregate landed payment CSV files into a SQL table of total, count and mean per merchant and date."""
    return publishing.publish_summary(spark, landing, output, table, strict).summary


def publish_detail(
    spark: SparkSession, payments: str, output: str, table: str
) -> DataFrame:
    """Clean raw payments, publish them as a row-level SQL table and show the counts by status."""
    return publishing.count_by_status(
        publishing.publish_detail(_read_raw_payments(spark, payments), output, table)
    )


def update_summary(
    spark: SparkSession, payments: str, folder: str, until: str | None = None
) -> DataFrame:
    """Incrementally update a stored summary with the raw payments that landed since the last run."""
    if not summary.update_summary(_read_raw_payments(spark, payments), folder, until):
        log.info("no payments have landed since the last run")
    return summary.read_summary(spark, folder)


def poll_feeds(
    spark: SparkSession,
    endpoints: str,
    snapshots: str,
    polled_at: datetime,
    wait: float = feed.SINGLE_RETRY_POLICY.wait_seconds,
) -> DataFrame:
    """Fetch the station feeds listed in a text file, one URL per line, and store the responses."""
    urls = (
        spark.read.text(endpoints)
        .select(trim("value").alias("url"))
        .filter(col("url") != "")
    )
    polls = urls.withColumn("polled_at", timestamp_ntz_literal(str(polled_at)))
    return feed.poll_feeds(
        polls,
        snapshots,
        http_transport(),
        replace(feed.SINGLE_RETRY_POLICY, wait_seconds=wait),
    )


def load_stations(
    spark: SparkSession,
    snapshots: str,
    history: str,
    zone: str = "UTC",
    strict: bool = False,
    run_id: str | None = None,
    table: str | None = None,
    rows_per_file: int = 0,
) -> DataFrame:
    """Append landed station snapshots to the date-partitioned history, and publish it if a table name is given."""
    result = station_history.load_snapshots(
        spark, snapshots, history, zone, strict, run_id, rows_per_file or None
    )
    if table:
        station_history.publish_history(spark, history, table)
    return result


def backfill_stations(
    spark: SparkSession,
    snapshots: str,
    history: str,
    first: date,
    last: date,
    zone: str = "UTC",
) -> None:
    """Backfill a date range of the station history from snapshots, leaving other partitions unchanged."""
    station_history.backfill(
        feed.read_snapshots(spark, snapshots), history, first, last, zone
    )


def compact_stations(
    spark: SparkSession, history: str, output: str, rows_per_file: int = 0
) -> DataFrame:
    """Write a deduplicated, compacted copy of the history with one row per report and one file per date."""
    return station_history.compact_history(
        station_history.read_history(spark, history), output, rows_per_file or None
    )


def extract_replica(
    spark: SparkSession,
    source: str,
    bronze: str,
    start: datetime,
    end: datetime,
    columns: str = ",".join(f2.TRANSACTION_COLUMNS),
    lake: str | None = None,
) -> DataFrame:
    """Extract F2 sales for a period to bronze from a JDBC URL or export directory; log lineage if a lake is given."""
    replica = (
        JdbcReplica(spark, source)
        if source.startswith("jdbc:")
        else ParquetReplica(spark, source)
    )
    if not lake:
        return f2.extract_period(replica, bronze, start, end, columns.split(","))
    with LakeRun(spark, lake, "replica_extract") as run:
        sales = f2.extract_period(replica, bronze, start, end, columns.split(","))
        inputs = ["source/f2_transactions", "source/f2_products"]
        run.record(
            bronze.removeprefix(f"{run.root}/"), inputs, sales.schema, sales.count()
        )
        return sales


def extract_crm(
    spark: SparkSession,
    url: str,
    cache: str,
    events: str,
    start: datetime,
    end: datetime,
) -> None:
    """Append customer changes for a period to the CRM events directory once all pages have been fetched."""
    windows = crm_api.build_time_windows(spark, start, end, timedelta(hours=1))
    changes = crm_api.extract_changes(windows, url, cache, http_transport())
    append_parquet(changes, events, run_id=f"{start:%Y%m%dT%H%M%S}-{end:%Y%m%dT%H%M%S}")


def land_bronze(
    spark: SparkSession,
    crm_events: str,
    f2_changes: str,
    f3_messages: str,
    bronze: str,
    interval: str | None = None,
) -> None:
    """Ingest the three change streams into bronze, once for all available data or continuously at an interval."""
    stream_to_bronze(
        spark, crm_events, f2_changes, f3_messages, bronze, TriggerConfig(interval)
    ).awaitTermination()


def build_lakehouse(
    spark: SparkSession, sources: str, root: str, schema: str
) -> DataFrame:
    """Build bronze, silver and the daily sales mart from the raw tables of the CRM and both sales systems."""
    return lakehouse.build_lakehouse(spark, sources, root, schema)


def build_marts(spark: SparkSession, root: str, schema: str, as_of: date) -> None:
    """Publish the star schema, revenue marts and customer features for an existing lakehouse."""
    gold.build_marts(spark, root, schema, str(as_of))


def refresh_lakehouse(
    spark: SparkSession,
    root: str,
    schema: str,
    sources: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Refresh silver, the marts and the star schema from new bronze files, first ingesting source logs if given."""
    if sources:
        lake_bronze.land_sources(spark, sources, root, list(LOGS))
    if not refresh.refresh_lakehouse(spark, root, schema, until):
        log.info("no changes have landed since the last run")
    return refresh.status_table(spark, root).show_as(f"{schema}.daily_status")


def rebuild_lakehouse(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Build silver and the daily sales mart anew from the lake's bronze alone, as after a change of rules."""
    return lakehouse.build_from_bronze(spark, root, schema)


def create_masked_views(spark: SparkSession, root: str, schema: str) -> None:
    """Create a masked view of the star schema, SCHEMA.sales_for_GROUP, for each user group."""
    secret = masking.get_masking_secret(spark)
    gold_views.publish_gold_views(
        spark, schema, gold_views.SALES_POLICY, secret, f"{root}/gold/tokens"
    )


def lineage(spark: SparkSession, root: str) -> DataFrame:
    """Show the lineage log of tables written by each run, newest first."""
    return (
        read_lineage_log(spark, root)
        .drop("table_schema")
        .orderBy(desc("started_at"), "table_name")
    )


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on a directory of raw tables, and write the result if an output path is given."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name!r}; 'lakewright list' shows them all"
        )
    result = queries[name](spark, data_dir)
    return replace_parquet(result, output) if output else result
