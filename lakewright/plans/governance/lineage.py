"""Lineage log that records each run's inputs and outputs, so any table can be traced to its sources."""

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, explode, inline_outer, lag
from pyspark.sql.types import StructType

from lakewright.sources.catalog import publish_table
from lakewright.sources.files import Folder
from lakewright.sources.sinks import replace_parquet
from lakewright.workspace import observe_metrics

LOG_FOLDER = "metadata/lineage"
LOG_SCHEMA = (
    "run_id string, job string, started_at timestamp_ntz, finished_at timestamp_ntz, outcome string, "
    "outputs array<struct<table_name: string, inputs: array<string>, table_schema: string, n_rows: bigint>>"
)


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()


class LakeRun:
    """Context manager that logs the tables a job run writes under the lake's ``root``, even if the run fails.

    Tables are identified by their path in the lake, such as ``silver/products``. Row counts are collected
    during the write.
    """

    def __init__(self, spark: SparkSession, root: str, job: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._record = {
            "run_id": uuid.uuid4().hex,
            "job": job,
            "started_at": _utc_now_iso(),
            "outputs": [],
        }

    def __enter__(self) -> "LakeRun":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        record = {
            **self._record,
            "finished_at": _utc_now_iso(),
            "outcome": "failed" if exc_type else "succeeded",
        }
        Folder(self.spark, f"{self.root}/{LOG_FOLDER}").create_text(
            f"{record['run_id']}.json", json.dumps(record)
        )

    def record(
        self,
        table_name: str,
        inputs: Sequence[str],
        schema: str | StructType,
        n_rows: int,
    ) -> None:
        """Log that this run wrote ``n_rows`` to a table."""
        schema_string = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).simpleString()
        output = {
            "table_name": table_name,
            "inputs": sorted(inputs),
            "table_schema": schema_string,
            "n_rows": n_rows,
        }
        self._record["outputs"].append(output)

    def write(self, table_name: str, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        """Overwrite a table and read it back."""
        return self._store(table_name, df, inputs, replace_parquet)

    def publish(
        self,
        table_name: str,
        df: DataFrame,
        inputs: Sequence[str],
        schema: str,
        partition_by: str | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Write a table, or just the partitions in ``only``, and register it (``gold/sales`` as ``schema.sales``)."""
        qualified_name = f"{schema}.{table_name.rpartition('/')[2]}"
        sink = partial(
            publish_table, table=qualified_name, partition_by=partition_by, only=only
        )
        return self._store(table_name, df, inputs, sink)

    def _store(
        self,
        table_name: str,
        df: DataFrame,
        inputs: Sequence[str],
        sink: Callable[..., DataFrame],
    ) -> DataFrame:
        observed_df, observation = observe_metrics(df, n_rows=count("*"))
        written_df = sink(observed_df, f"{self.root}/{table_name}")
        self.record(table_name, inputs, df.schema, observation.get["n_rows"])
        return written_df


def read_lineage_log(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per run and output table. A table's ``schema_version`` increments on each schema change."""
    runs = spark.read.schema(LOG_SCHEMA).json(f"{root}/{LOG_FOLDER}")
    table_window = Window.partitionBy("table_name").orderBy("started_at", "run_id")
    is_new_schema = (
        ~lag("table_schema").over(table_window).eqNullSafe(col("table_schema"))
    )
    writes = (
        runs.select("*", inline_outer("outputs"))
        .drop("outputs")
        .withColumn("schema_version", is_new_schema)
    )
    return writes.withColumn(
        "schema_version", count_if("schema_version").over(table_window).cast("int")
    )


def trace_sources(lineage_log: DataFrame) -> DataFrame:
    """Return each table's ``sources``: the direct or transitive inputs that no logged run produced."""
    return lineage_log.sparkSession.sql(
        """
        WITH RECURSIVE upstream (table_name, input, path) AS (
            SELECT table_name, input, array(table_name) FROM {edges}
            UNION ALL
            SELECT u.table_name, e.input, array_union(u.path, array(u.input))
            FROM upstream u JOIN {edges} e ON e.table_name = u.input AND NOT array_contains(u.path, u.input)
        )
        SELECT table_name, sort_array(collect_set(input)) AS sources
        FROM upstream u LEFT ANTI JOIN {edges} written ON written.table_name = u.input
        GROUP BY table_name
        """,
        edges=lineage_log.select(
            "table_name", explode("inputs").alias("input")
        ).distinct(),
    )
