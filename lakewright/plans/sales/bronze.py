"""The bronze layer: unmodified source data, and the only source for builds, refreshes and replays.

CRM events and both change logs are streamed into ``bronze/changes``. Each file is ingested exactly once, whether the
stream runs continuously or stops after the backlog. Full-snapshot tables each have a sibling directory.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.customers.contacts import CUSTOMER_TABLES
from lakewright.plans.governance.lineage import LakeRun
from lakewright.plans.sales.products import PRODUCT_TABLES
from lakewright.plans.sales.transactions import TRANSACTION_TABLES
from lakewright.sources.ledger import Batch
from lakewright.sources.tables import SCHEMAS, table_path
from lakewright.streaming.changes import (
    LOGS,
    read_bronze,
    replay_bronze,
    stream_to_bronze,
)
from lakewright.workspace import run_concurrently

SOURCE_TABLES = (*CUSTOMER_TABLES, *PRODUCT_TABLES, *TRANSACTION_TABLES)
CHANGES_PATH = "bronze/changes"


def bronze_name(table: str) -> str:
    """Return a source table's path relative to the lake root, which is also its name in the lineage log."""
    return (
        f"{CHANGES_PATH}/source={LOGS[table]}" if table in LOGS else f"bronze/{table}"
    )


def land_sources(
    spark: SparkSession,
    source_dir: str,
    root: str,
    tables: Sequence[str] = SOURCE_TABLES,
) -> None:
    """Ingest new files for the change logs in ``tables`` and fully reload the other tables.

    The set of change logs must stay the same across runs on a given lake.
    """
    with LakeRun(spark, root, "bronze_landing") as run:

        def ingest_change_logs() -> None:
            paths = {
                name: table_path(source_dir, name) if name in tables else None
                for name in LOGS
            }
            stream = stream_to_bronze(spark, bronze=f"{root}/{CHANGES_PATH}", **paths)
            stream.awaitTermination()
            batch_counts = [
                batch.observedMetrics["landed"]
                for batch in stream.recentProgress
                if batch.numInputRows
            ]
            for name in filter(paths.get, LOGS):
                n_rows = sum(counts[LOGS[name]] for counts in batch_counts)
                run.record(bronze_name(name), [f"source/{name}"], SCHEMAS[name], n_rows)

        def copy_snapshot(name: str) -> None:
            run.write(
                bronze_name(name),
                spark.read.parquet(table_path(source_dir, name)),
                [f"source/{name}"],
            )

        run_concurrently(
            spark,
            ingest_change_logs,
            *(partial(copy_snapshot, name) for name in tables if name not in LOGS),
        )


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze(spark, f"{root}/{CHANGES_PATH}")


def get_batch_changes(batch: Batch, changes: DataFrame) -> DataFrame:
    """Filter ``changes`` to one batch, pruning partitions by ingest date."""
    return batch.of(changes, changes["received_at"], changes["ingest_date"])


def read_source_tables(
    changes: DataFrame, root: str, table_names: Sequence[str]
) -> list[DataFrame]:
    """Read tables in their source schemas: change logs from ``changes``, the others from their bronze snapshots."""
    return [
        (
            replay_bronze(changes, LOGS[name])
            if name in LOGS
            else changes.sparkSession.read.schema(SCHEMAS[name]).parquet(
                f"{root}/{bronze_name(name)}"
            )
        )
        for name in table_names
    ]
