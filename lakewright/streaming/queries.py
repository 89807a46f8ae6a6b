"""Queries that run the streaming jobs over all available data in a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.payments.cleaning import PAYMENT_SCHEMA
from lakewright.plans.payments.summary import read_summary
from lakewright.plans.sales.bronze import land_sources
from lakewright.plans.sales.lakehouse import replay_transactions
from lakewright.plans.sales.products import read_product_crosswalk
from lakewright.plans.sales.transactions import TRANSACTION_TABLES
from lakewright.plans.stations.history import HISTORY_SCHEMA
from lakewright.sources.sinks import read_parquet
from lakewright.sources.tables import table_path
from lakewright.streaming import changes, payments, stations
from lakewright.workspace import scratch_folder


def bronze_stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CRM events and both change streams unmodified and return the bronze layer."""
    bronze = scratch_folder(spark, "bronze")
    sources = (
        table_path(data_dir, name)
        for name in ("crm_events", "f2_changes", "f3_messages")
    )
    changes.stream_to_bronze(spark, *sources, bronze).awaitTermination()
    return changes.read_bronze(spark, bronze)


def bronze_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver transactions from the bronze layer without rereading the sources."""
    root = scratch_folder(spark, "lake")
    land_sources(spark, data_dir, root, TRANSACTION_TABLES)
    return replay_transactions(spark, root)


def payments_load_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each payment file in the landing zone once and return the ledger of control totals."""
    output = scratch_folder(spark, "bronze")
    payments.stream_files(
        spark, table_path(data_dir, "landing_objects"), output
    ).awaitTermination()
    return read_parquet(spark, f"{output}/ledger", payments.LEDGER_SCHEMA)


def payments_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments summary maintained by the streaming job."""
    folder = scratch_folder(spark, "summary")
    payments.stream_summary(
        spark, table_path(data_dir, "payments_raw"), folder
    ).awaitTermination()
    return read_summary(spark, folder)


def payments_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated payment records."""
    folder = scratch_folder(spark, "payments")
    payments.stream_distinct(
        spark, table_path(data_dir, "payments_raw"), folder
    ).awaitTermination()
    return read_parquet(spark, folder, PAYMENT_SCHEMA)


def station_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date-partitioned station history written by the streaming job."""
    folder = scratch_folder(spark, "history")
    stations.stream_history(
        spark, table_path(data_dir, "station_responses"), folder
    ).awaitTermination()
    return read_parquet(spark, folder, f"response_id bigint, {HISTORY_SCHEMA}")


def station_latest_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each station."""
    folder = scratch_folder(spark, "latest")
    stations.stream_latest_status(
        spark, table_path(data_dir, "station_responses"), folder
    ).awaitTermination()
    return stations.latest_status_table(spark, folder).read()


def station_hourly_availability_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bike availability per station from the live feed."""
    folder = scratch_folder(spark, "hourly")
    stations.stream_hourly_availability(
        spark, table_path(data_dir, "station_responses"), folder
    ).awaitTermination()
    return stations.read_hourly_availability(spark, folder)


def station_report_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's sessions of continuous reporting."""
    folder = scratch_folder(spark, "sessions")
    stations.stream_sessions(
        spark, table_path(data_dir, "station_responses"), folder
    ).awaitTermination()
    return stations.session_table(spark, folder).read()


def f3_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table of invalid F3 messages and their rejection reasons."""
    folder = scratch_folder(spark, "dead-letters")
    changes.stream_dead_letters(
        spark, table_path(data_dir, "f3_messages"), folder
    ).awaitTermination()
    return read_parquet(spark, folder, changes.DEAD_LETTER_SCHEMA)


def f2_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return F2 inserts and updates enriched with the unified product ID, category and net amount."""
    folder = scratch_folder(spark, "enriched")
    products = read_product_crosswalk(spark, data_dir)
    changes.stream_enriched(
        table_path(data_dir, "f2_changes"), products, folder
    ).awaitTermination()
    return read_parquet(spark, folder, changes.ENRICHED_SCHEMA)
