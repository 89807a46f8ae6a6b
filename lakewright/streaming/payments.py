"""Streaming jobs for payments.

Payments and their duplicates can arrive arbitrarily late, so no watermark could safely evict
state. These jobs keep state in their target tables instead, and read only the periods affected by
each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.cleaning import first_matching_label
from lakewright.functions.dates import parse_timestamp
from lakewright.functions.text import row_digest
from lakewright.operators.projection import union_all
from lakewright.operators.skew import repartition_small_input
from lakewright.plans.payments.cleaning import (
    PAYMENT_COLUMNS,
    PAYMENT_SCHEMA,
    clean_payments,
)
from lakewright.plans.payments.loading import is_payment_file
from lakewright.plans.payments.summary import add_up, totals, totals_table
from lakewright.sources.landing import split_lines
from lakewright.sources.records import get_accepted_rows, validate_csv_lines
from lakewright.sources.sinks import append_parquet, append_new_rows
from lakewright.sources.tables import SCHEMAS
from lakewright.sources.versioned import Progress
from lakewright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    apply_batches,
    read_parquet_stream,
    read_object_stream,
    start,
)
from lakewright.workspace import cached

LEDGER_SCHEMA = "object_key string, load_state string, n_accepted bigint, n_rejected bigint, total_amount double"


def stream_summary(
    spark: SparkSession, source: str, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge incoming payments into the summary table in ``folder``, no matter how late they arrive."""
    table = totals_table(spark, folder)

    def merge_batch(payments: DataFrame, progress: Progress) -> None:
        table.merge(totals(payments), add_up, progress)

    cleaned_df = clean_payments(
        read_parquet_stream(spark, source, SCHEMAS["payments_raw"], pace)
    )
    return apply_batches(
        cleaned_df.select("id", "name", "amount", "created_at"),
        table,
        merge_batch,
        pace,
    )


def stream_distinct(
    spark: SparkSession, source: str, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append incoming payment records to a silver folder, dropping only exact duplicates.

    Records are stored with their ``digest`` and sorted by it. Each batch reads only that column, for the affected weeks.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(
            batch_df, folder, ["digest"], parse_timestamp(col("created_at"))
        )

    payments = read_parquet_stream(spark, source, SCHEMAS["payments_raw"], pace).select(
        *PAYMENT_COLUMNS
    )
    # Adding zero normalizes -0.0 to 0.0. They are equal, but their string forms would hash differently.
    payments = payments.withColumn("amount", col("amount") + 0.0).withColumn(
        "digest", row_digest(*PAYMENT_COLUMNS)
    )
    return start(payments.writeStream.foreachBatch(append_batch), folder, pace)


def ledger_entries(files: DataFrame, validated_lines: DataFrame) -> DataFrame:
    """Compute the load state and control totals of each payment file from its validated lines."""
    is_accepted = col("is_accepted")
    is_bad_header = col("reason") == "bad_header"
    entries = files.select("object_key", (col("body") == "").alias("is_empty"))
    state_conditions = {
        "empty": bool_or("is_empty"),
        "bad_header": bool_or(is_bad_header),
    }
    return (
        union_all(
            [entries, validated_lines.withColumn("is_accepted", col("reason").isNull())]
        )
        .groupBy("object_key")
        .agg(
            first_matching_label(state_conditions)
            .otherwise("loaded")
            .alias("load_state"),
            count_if(is_accepted).alias("n_accepted"),
            count_if(~is_accepted & ~is_bad_header).alias("n_rejected"),
            coalesce(F.sum(when(is_accepted, col("amount"))), lit(0.0)).alias(
                "total_amount"
            ),
        )
    )


def stream_files(
    spark: SparkSession, landing: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Load each incoming payment file into ``output/payments`` exactly once and record it in ``output/ledger``.

    Ledger entries are written after the payment rows, so the ledger never reports rows that have not been loaded.
    """

    def load_batch(files: DataFrame, batch_id: int) -> None:
        lines = split_lines(repartition_small_input(files, "object_key"))
        with cached(
            validate_csv_lines(lines, PAYMENT_SCHEMA).drop("line")
        ) as validated_lines:
            append_parquet(
                get_accepted_rows(validated_lines),
                f"{output}/payments",
                run_id=f"batch-{batch_id}",
            )
            append_parquet(
                ledger_entries(files, validated_lines),
                f"{output}/ledger",
                run_id=f"batch-{batch_id}",
            )

    payment_files = read_object_stream(spark, landing, pace).filter(is_payment_file())
    return start(payment_files.writeStream.foreachBatch(load_batch), output, pace)
