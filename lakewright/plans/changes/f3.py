"""F3, the sales system available only as a topic of JSON CDC messages.

A payload is ``{"op": "c|u|d", "lsn": ..., "after": {...}}``. An old change can be redelivered under a
new offset, so an order's changes are sorted by ``lsn``, with shard and offset only as tiebreakers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, schema_of_variant, try_add, when

from lakewright.functions.cleaning import first_matching_label, is_true
from lakewright.operators.dedup import drop_deleted, deduplicate_by_max
from lakewright.operators.sequences import integer_bucket, with_next
from lakewright.operators.skew import repartition_small_input
from lakewright.sources.documents import parse_documents
from lakewright.sources.sinks import replace_parquet
from lakewright.workspace import materialize, run_concurrently

ORDER_SCHEMA = (
    "struct<account: string, sku: string, sold: string, units: bigint, unit_cents: bigint, "
    "discount_cents: bigint, via: string, state: string>"
)
PAYLOAD_SCHEMA = f"struct<op: string, lsn: variant, after: {ORDER_SCHEMA}>"
MESSAGE_KEYS = ("shard", "log_offset")
VERSION_ORDER = ("lsn", *MESSAGE_KEYS)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into ``op``, ``lsn`` and ``after``. Invalid messages keep their payload and get a ``reason``.

    Null payloads are only tombstones for the topic's log compaction, so they are dropped.
    """
    with_payload = repartition_small_input(
        messages.filter(col("payload").isNotNull()), *MESSAGE_KEYS
    )
    parsed = parse_documents(
        with_payload, col("payload"), PAYLOAD_SCHEMA
    ).withColumnRenamed("document", "change")
    op = col("change.op")
    error_conditions = {
        "bad_json": col("change").isNull(),
        "no_key": col("order_ref").isNull(),
        "bad_op": ~is_true(op.isin("c", "u", "d")),
        "no_lsn": ~is_true(schema_of_variant("change.lsn") == "BIGINT"),
        "no_row": (op != "d") & col("change.after").isNull(),
    }
    return parsed.withColumn("reason", first_matching_label(error_conditions)).select(
        *MESSAGE_KEYS,
        "received_at",
        "order_ref",
        "reason",
        when(col("reason").isNotNull(), col("payload")).alias("payload"),
        "change.op",
        col("change.lsn").try_cast("bigint").alias("lsn"),
        "change.after",
    )


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the invalid messages, one row per delivery."""
    return parsed.filter(col("reason").isNotNull()).drop("op", "lsn", "after")


def order_versions(parsed: DataFrame) -> DataFrame:
    """Convert valid messages to order versions. Deletes become tombstones."""
    return parsed.filter(col("reason").isNull()).select(
        "order_ref", *VERSION_ORDER, "after.*", (col("op") == "d").alias("is_deleted")
    )


def current_orders(parsed: DataFrame) -> DataFrame:
    """Return the latest version of each non-deleted order, even if its insert was never received."""
    return drop_deleted(
        deduplicate_by_max(order_versions(parsed), ["order_ref"], VERSION_ORDER)
    ).drop(*MESSAGE_KEYS)


def write_current_orders(messages: DataFrame, silver_dir: str) -> DataFrame:
    """Parse the topic once, write ``orders`` and ``dead_letters`` under ``silver_dir``, and return the orders."""
    parsed = materialize(parse_messages(messages), "messages")
    orders, _ = run_concurrently(
        messages.sparkSession,
        lambda: replace_parquet(current_orders(parsed), f"{silver_dir}/orders"),
        lambda: replace_parquet(
            dead_letters(parsed).distinct(), f"{silver_dir}/dead_letters"
        ),
    )
    return orders


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between each shard's first and last message."""
    offsets = messages.groupBy(*MESSAGE_KEYS).agg(
        F.min("received_at").alias("received_at")
    )
    offset_bucket = integer_bucket(messages, "log_offset")
    first_missing = try_add("log_offset", lit(1))
    next_offset = col("next.log_offset")
    return (
        with_next(
            offsets, "shard", "log_offset", offset_bucket, ["log_offset", "received_at"]
        )
        .filter(next_offset > first_missing)
        .select(
            "shard",
            first_missing.alias("gap_start"),
            (next_offset - 1).alias("gap_end"),
            (next_offset - first_missing).alias("n_missing"),
            col("received_at").alias("received_before"),
            col("next.received_at").alias("received_after"),
        )
    )
