"""Shared streaming helpers for file sources and idempotent micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from lakewright.sources.landing import text_to_objects, is_archive
from lakewright.sources.tables import SCHEMAS
from lakewright.sources.versioned import Progress, VersionedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings. The default processes all available data and stops, which suits scheduled jobs.

    With an ``interval``, such as ``"30 seconds"``, the stream keeps running. ``max_files`` limits the files per batch.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


def _stream_reader(spark: SparkSession, config: TriggerConfig) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", config.max_files)
        if config.max_files
        else spark.readStream
    )


def read_parquet_stream(
    spark: SparkSession, source: str, schema: str, config: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first. ``source`` may also be a single file."""
    # The file source requires a plain path to be a folder, but a glob can match a file or a folder.
    parent, slash, name = source.rstrip("/").rpartition("/")
    return (
        _stream_reader(spark, config)
        .schema(schema)
        .parquet(f"{parent}{slash}{{{name}}}")
    )


def read_object_stream(
    spark: SparkSession, landing: str, config: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Stream whole files from a landing zone, one row per file."""
    if is_archive(landing):
        return read_parquet_stream(spark, landing, SCHEMAS["landing_objects"], config)
    return text_to_objects(
        _stream_reader(spark, config).text(
            landing, wholetext=True, recursiveFileLookup=True
        ),
        landing,
    )


def start(
    writer: DataStreamWriter, target: str, config: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query with its checkpoint inside ``target``, so the two cannot be mismatched."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def apply_batches(
    stream: DataFrame,
    table: VersionedTable,
    commit_batch: Callable[[DataFrame, Progress], object],
    config: TriggerConfig,
) -> StreamingQuery:
    """Write each micro-batch to ``table`` with ``commit_batch``, which must also commit the progress it receives.

    The progress records the batch ID, so batches replayed after a restart are skipped. Data the stream wrote
    for versions older than its last three is cleaned up as it runs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version().progress.get("batch", -1):
            commit_batch(batch_df, {"batch": batch_id})
            table.release_superseded()

    return start(stream.writeStream.foreachBatch(process_batch), table.root.uri, config)
