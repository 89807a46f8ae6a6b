"""CDC jobs that read a directory of raw tables. Any files they write go to scratch directories."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators.dedup import drop_deleted
from lakewright.plans.changes import f2, f3, monitoring
from lakewright.sources.replica import ParquetReplica
from lakewright.sources.tables import read_table, read_tables
from lakewright.workspace import scratch_folder


def _read_snapshot_and_changes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "f2_transactions", "f2_changes")


def f2_replica_extract(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 1),
    end: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Extract one period of F2 sales to bronze and return them with product name and category."""
    return f2.extract_period(
        ParquetReplica(spark, data_dir), scratch_folder(spark, "bronze"), start, end
    )


def f2_cdc_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the snapshot and return the current F2 transactions from the silver table."""
    table_dir = scratch_folder(spark, "f2-transactions")
    f2.merge_changes(*_read_snapshot_and_changes(spark, data_dir), table_dir)
    return drop_deleted(f2.transaction_table(spark, table_dir).read())


def f2_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective operation and changed columns for each F2 change log entry."""
    return f2.audit_changes(*_read_snapshot_and_changes(spark, data_dir))


def f2_month_end_restatement(
    spark: SparkSession,
    data_dir: str,
    close_dates: tuple[str, ...] = ("2024-05-01", "2024-06-01", "2024-07-01"),
) -> DataFrame:
    """Return monthly F2 sales as of each month-end close."""
    return f2.restate_months(*_read_snapshot_and_changes(spark, data_dir), close_dates)


def f3_cdc_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current F3 orders from CDC messages, write them to silver and return them."""
    return f3.write_current_orders(
        read_table(spark, data_dir, "f3_messages"), scratch_folder(spark, "f3")
    )


def f3_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in the F3 topic."""
    return f3.find_offset_gaps(read_table(spark, data_dir, "f3_messages"))


def change_log_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message counts by outcome for both sales systems."""
    return monitoring.reconcile_messages(
        *read_tables(spark, data_dir, "f2_changes", "f3_messages")
    )


def change_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly delivery lag statistics for CRM and F2 changes."""
    return monitoring.compute_delivery_lag(
        *read_tables(spark, data_dir, "crm_events", "f2_changes")
    )
