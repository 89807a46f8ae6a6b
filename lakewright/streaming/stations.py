"""Streaming jobs for station snapshots, read from JSON files or a table whose path ends in ``.parquet``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.dates import (
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    seconds_between,
    time_bucket,
    week_start,
)
from lakewright.operators.dedup import deduplicate_by_max
from lakewright.plans.stations.feed import (
    STATE_COLUMNS,
    objects_to_responses,
    get_timestamped_records,
    is_fresh,
    validate_records,
    get_valid_records,
)
from lakewright.plans.stations.history import append_responses
from lakewright.plans.stations.service import REPORT_TTL_SECONDS
from lakewright.sources.landing import is_archive
from lakewright.sources.tables import SCHEMAS
from lakewright.sources.versioned import PartitionedTable, Progress
from lakewright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    apply_batches,
    read_parquet_stream,
    read_object_stream,
    start,
)
from lakewright.workspace import cached


def _read_response_stream(
    spark: SparkSession, source: str, pace: TriggerConfig
) -> DataFrame:
    if is_archive(source):
        return read_parquet_stream(spark, source, SCHEMAS["station_responses"], pace)
    return objects_to_responses(read_object_stream(spark, source, pace))


def get_fresh_samples(responses: DataFrame) -> DataFrame:
    """Return valid records that are neither stale nor future-dated, including repeats across polls."""
    return get_valid_records(validate_records(responses)).filter(is_fresh())


def stream_history(
    spark: SparkSession,
    source: str,
    history: str,
    zone: str = "UTC",
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append snapshots with their ``response_id`` to the date-partitioned history, quarantining invalid records."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_responses(
            batch_df, history, zone, run_id=f"batch-{batch_id}", extras=["response_id"]
        )

    return start(
        _read_response_stream(spark, source, pace).writeStream.foreachBatch(
            append_batch
        ),
        history,
        pace,
    )


def latest_status_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table with one row per station. It is fully rewritten because most rows change on each poll."""
    schema = (
        "station_id bigint, reported_at timestamp_ntz, bikes_available bigint, docks_available bigint, "
        "total_capacity bigint, is_renting boolean, is_returning boolean"
    )
    return PartitionedTable(spark, folder, schema)


def _latest(records: DataFrame) -> DataFrame:
    order_cols = ["reported_at", *STATE_COLUMNS]
    return deduplicate_by_max(
        records.select("station_id", *order_cols), ["station_id"], order_cols
    )


def stream_latest_status(
    spark: SparkSession, source: str, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each station's latest report, based on event time rather than arrival order."""
    table = latest_status_table(spark, folder)

    def upsert_batch(batch_df: DataFrame, progress: Progress) -> None:
        table.merge(_latest(get_timestamped_records(batch_df)), _latest, progress)

    return apply_batches(
        _read_response_stream(spark, source, pace), table, upsert_batch, pace
    )


def hourly_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of availability aggregates per station and hour, partitioned by day."""
    schema = (
        "station_id bigint, hour_start timestamp_ntz, n_samples bigint, total_bikes double, min_bikes bigint, "
        "max_bikes bigint, n_empty bigint, n_full bigint"
    )
    return PartitionedTable(spark, folder, schema, col("hour_start").cast("date"))


def aggregate_hourly(samples: DataFrame) -> DataFrame:
    bikes = col("bikes_available")
    hour_start = from_epoch_seconds(
        time_bucket(col("reported_at"), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    return samples.groupBy("station_id", hour_start.alias("hour_start")).agg(
        count("*").alias("n_samples"),
        F.sum(bikes.cast("double")).alias("total_bikes"),
        F.min(bikes).alias("min_bikes"),
        F.max(bikes).alias("max_bikes"),
        count_if(bikes <= 0).alias("n_empty"),
        count_if(col("docks_available") <= 0).alias("n_full"),
    )


def _merge_hourly_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("station_id", "hour_start").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_samples", "total_bikes", "n_empty", "n_full")
        ),
        F.min("min_bikes").alias("min_bikes"),
        F.max("max_bikes").alias("max_bikes"),
    )


def stream_hourly_availability(
    spark: SparkSession, source: str, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain hourly availability per station, including hours still in progress.

    Each batch is merged into the stored aggregates. A watermark would drop samples from any feed that
    lags behind the others.
    """
    table = hourly_table(spark, folder)

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        table.merge(
            aggregate_hourly(get_fresh_samples(batch_df)),
            _merge_hourly_aggregates,
            progress,
        )

    return apply_batches(
        _read_response_stream(spark, source, pace), table, merge_batch, pace
    )


def read_hourly_availability(spark: SparkSession, folder: str) -> DataFrame:
    aggregates = (
        hourly_table(spark, folder)
        .read()
        .withColumnRenamed("total_bikes", "mean_bikes")
    )
    return aggregates.withColumn("mean_bikes", col("mean_bikes") / col("n_samples"))


def session_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table with one row per reporting session, partitioned by the week the session ends."""
    schema = "station_id bigint, first_report timestamp_ntz, last_report timestamp_ntz, n_samples bigint"
    return PartitionedTable(spark, folder, schema, week_start(col("last_report")))


def build_partial_sessions(samples: DataFrame) -> DataFrame:
    """Pre-aggregate samples into time buckets the size of the session gap, so no bucket spans two sessions."""
    bucket = time_bucket(col("reported_at"), REPORT_TTL_SECONDS).alias("block")
    return (
        samples.groupBy("station_id", bucket)
        .agg(
            F.min("reported_at").alias("first_report"),
            F.max("reported_at").alias("last_report"),
            count("*").alias("n_samples"),
        )
        .drop("block")
    )


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge sessions that overlap or fall within the session gap. A station has at most a few input rows per day."""
    station_window = Window.partitionBy("station_id").orderBy(
        "first_report", "last_report"
    )
    previous_end = F.max("last_report").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens",
            seconds_between(previous_end, col("first_report")) > REPORT_TTL_SECONDS,
        )
        .withColumn("session", count_if("opens").over(station_window))
        .groupBy("station_id", "session")
        .agg(
            F.min("first_report").alias("first_report"),
            F.max("last_report").alias("last_report"),
            F.sum("n_samples").alias("n_samples"),
        )
        .drop("session")
    )


def stream_sessions(
    spark: SparkSession, source: str, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each station's reporting sessions, including open sessions.

    Spark's session windows only emit closed sessions, so each batch is instead merged with the stored
    sessions that end late enough to be affected. Partitions for earlier weeks are not read.
    """
    table = session_table(spark, folder)

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        with cached(
            build_partial_sessions(get_fresh_samples(batch_df))
        ) as partial_sessions:
            lookback_start = F.min("first_report") - expr(
                f"INTERVAL {REPORT_TTL_SECONDS} SECONDS"
            )
            (first_week,) = partial_sessions.agg(
                week_start(lookback_start).cast("string")
            ).first()
            if first_week:
                weeks = [week for week in table.version().folders if week >= first_week]
                table.commit(
                    merge_sessions(partial_sessions.unionByName(table.read(weeks))),
                    weeks,
                    progress,
                )

    return apply_batches(
        _read_response_stream(spark, source, pace), table, merge_batch, pace
    )
