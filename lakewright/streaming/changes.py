"""Streaming jobs for CRM events and the change logs of both sales systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, from_json, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.money import net_of_discount
from lakewright.operators.projection import union_all
from lakewright.operators.skew import gather_partitions, lookup
from lakewright.plans.changes import f2, f3
from lakewright.plans.sales.products import PRODUCT_ID
from lakewright.sources.sinks import append_new_rows, read_parquet
from lakewright.sources.tables import SCHEMAS
from lakewright.sources.versioned import Progress
from lakewright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    apply_batches,
    read_parquet_stream,
    start,
)

# Maps each streaming source table to its source system.
LOGS = {"crm_events": "f1", "f2_changes": "f2", "f3_messages": "f3"}

BRONZE_SCHEMA = (
    "source string, shard bigint, sequence_no bigint, message_key string, received_at timestamp_ntz, "
    "ingest_date date, payload string"
)
BRONZE_PARTITIONS = ("source", "ingest_date")
DEAD_LETTER_SCHEMA = "shard bigint, log_offset bigint, received_at timestamp_ntz, order_ref string, reason string, payload string"
ENRICHED_SCHEMA = (
    "lsn bigint, txn_id bigint, op string, sold_at timestamp_ntz, net_amount decimal(18,2), "
    f"{PRODUCT_ID} string, category_key string"
)

_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _wrap_in_envelope(
    df: DataFrame,
    source: str,
    sequence_col: str,
    key_col: str,
    payload: Column,
    *extra_cols: str,
) -> DataFrame:
    return df.select(
        lit(source).alias("source"),
        *extra_cols,
        col(sequence_col).alias("sequence_no"),
        col(key_col).cast("string").alias("message_key"),
        "received_at",
        col("received_at").cast("date").alias("ingest_date"),
        payload.alias("payload"),
    )


def stream_to_bronze(
    spark: SparkSession,
    crm_events: str | None,
    f2_changes: str | None,
    f3_messages: str | None,
    bronze: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest raw rows from the given folders into ``bronze`` exactly once, partitioned by source and date.

    Read the output with Spark, which uses the sink's metadata log to ignore files from interrupted batches.
    Each batch's progress reports row counts per source in the ``landed`` metric.
    """
    row_json = to_json(struct("*"), _LOSSLESS_JSON)
    source_configs = {
        "f3_messages": (
            f3_messages,
            "log_offset",
            "order_ref",
            col("payload"),
            "shard",
        ),
        "f2_changes": (f2_changes, "lsn", "txn_id", row_json),
        "crm_events": (crm_events, "event_id", "crm_id", row_json),
    }
    bronze_df = union_all(
        _wrap_in_envelope(
            read_parquet_stream(spark, folder, SCHEMAS[name], pace),
            LOGS[name],
            *envelope_args,
        )
        for name, (folder, *envelope_args) in source_configs.items()
        if folder
    )
    counts = (
        count_if(col("source") == source).alias(source) for source in LOGS.values()
    )
    writer = gather_partitions(
        bronze_df.observe("landed", *counts), *BRONZE_PARTITIONS
    ).writeStream
    return start(
        writer.partitionBy(*BRONZE_PARTITIONS).format("parquet").option("path", bronze),
        bronze,
        pace,
    )


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    return read_parquet(spark, bronze, BRONZE_SCHEMA)


def replay_bronze(bronze: DataFrame, source: str) -> DataFrame:
    """Reconstruct the original rows of ``source`` (``f1``, ``f2`` or ``f3``) from the bronze layer."""
    source_df = bronze.filter(col("source") == source)
    if source == "f3":
        messages = source_df.withColumnsRenamed(
            {"sequence_no": "log_offset", "message_key": "order_ref"}
        )
        return messages.select(
            "log_offset", "shard", "received_at", "order_ref", "payload"
        )
    schema = SCHEMAS[{"f1": "crm_events", "f2": "f2_changes"}[source]]
    return source_df.select(
        from_json("payload", schema, {"mode": "FAILFAST"}).alias("row")
    ).select("row.*")


def stream_upserts(
    snapshot: DataFrame, source: str, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert F2 changes into a table initialized from ``snapshot``. Changes may arrive out of order."""
    spark = snapshot.sparkSession
    table = f2.transaction_table(spark, folder)
    table.start_from(f2.snapshot_versions(snapshot))

    def upsert_batch(changes: DataFrame, progress: Progress) -> None:
        table.compact()
        table.upsert(f2.change_versions(changes), progress)

    return apply_batches(
        read_parquet_stream(spark, source, SCHEMAS["f2_changes"], pace),
        table,
        upsert_batch,
        pace,
    )


def stream_dead_letters(
    spark: SparkSession, source: str, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Write each invalid F3 message to the dead-letter table once, with its rejection reason."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(
            f3.dead_letters(f3.parse_messages(batch_df)),
            folder,
            f3.MESSAGE_KEYS,
            col("received_at"),
        )

    messages = read_parquet_stream(spark, source, SCHEMAS["f3_messages"], pace)
    return start(messages.writeStream.foreachBatch(append_batch), folder, pace)


def stream_enriched(
    source: str, products: DataFrame, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each F2 insert and update once, enriched with its net amount and its product from a stored crosswalk."""
    product_lookup = products.filter(col("source") == "f2").select(
        col("source_id").try_cast("bigint").alias("product_id"),
        PRODUCT_ID,
        "category_key",
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(
            lookup(batch_df, product_lookup, ["product_id"]),
            folder,
            ["lsn"],
            col("committed_at"),
        )

    changes = read_parquet_stream(
        products.sparkSession, source, SCHEMAS["f2_changes"], pace
    ).filter(col("op") != "d")
    net_amount = net_of_discount(col("amount"), col("discount")).alias("net_amount")
    sales = changes.select(
        "lsn", "txn_id", "op", "committed_at", "sold_at", "product_id", net_amount
    )
    return start(sales.writeStream.foreachBatch(append_batch), folder, pace)
