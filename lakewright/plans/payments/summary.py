"""The payments summary: total, count and mean per merchant and creation date.

The columns keep the Spanish names that downstream users query: ``conteo_transacciones`` is the number of
payments with a non-null id, and ``promedio`` is the mean amount of all payments, including those with a null id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lakewright.functions.dates import month_start
from lakewright.operators.ordering import with_row_index
from lakewright.operators.projection import compute_once
from lakewright.plans.payments.cleaning import clean_payments
from lakewright.sources.ledger import FileLedger
from lakewright.sources.sinks import replace_parquet
from lakewright.sources.versioned import PartitionedTable

SUMMARY_KEYS = ("name", "created_at")
TOTALS_SCHEMA = "name string, created_at timestamp_ntz, total_amount double, conteo_transacciones bigint, n_rows bigint"


def filter_valid_summary_keys(clean_df: DataFrame) -> DataFrame:
    """Return the cleaned payments with a non-null merchant name and creation date."""
    named_df = clean_df.filter(col("name").isNotNull())
    created_at = col("created_at")
    return (
        compute_once(named_df, created_at=created_at)
        .filter(created_at.isNotNull())
        .select(*clean_df.columns)
    )


def additive_measures() -> list[Column]:
    """Return aggregates over cleaned payments that, unlike a mean, can be summed across batches."""
    return [
        F.sum("amount").alias("total_amount"),
        count("id").alias("conteo_transacciones"),
        count("*").alias("n_rows"),
    ]


def totals(clean_df: DataFrame) -> DataFrame:
    return (
        filter_valid_summary_keys(clean_df)
        .groupBy(*SUMMARY_KEYS)
        .agg(*additive_measures())
    )


def add_up(parts: DataFrame) -> DataFrame:
    """Sum the partial ``totals`` of separate batches by summary key."""
    measures = [name for name in parts.columns if name not in SUMMARY_KEYS]
    return parts.groupBy(*SUMMARY_KEYS).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def with_mean(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("promedio", col("total_amount") / col("n_rows")).drop(
        "n_rows"
    )


def summarize(clean_df: DataFrame) -> DataFrame:
    """Summarize cleaned payments with a single shuffle of partial aggregates."""
    return with_mean(totals(clean_df))


def write_ordered(summary: DataFrame, path: str) -> DataFrame:
    """Write the summary with a ``row_index``, sorted so that file name order matches key order."""
    return replace_parquet(
        with_row_index(summary, SUMMARY_KEYS).orderBy("row_index"), path
    )


def totals_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the totals table that backs the incremental summary, partitioned by month."""
    return PartitionedTable(spark, path, TOTALS_SCHEMA, month_start(col("created_at")))


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return with_mean(totals_table(spark, path).read())


def update_summary(raw_df: DataFrame, path: str, until: str | None = None) -> bool:
    """Merge unprocessed payments that landed before ``until`` into the stored summary.

    ``raw_df`` must be read directly from files. The ledger tracks progress by file, so late-arriving files are not
    missed. A batch's totals and batch number are committed atomically to prevent double counting. Returns False
    and leaves the summary unchanged if there is no new data.
    """
    table = totals_table(raw_df.sparkSession, path)
    ledger = FileLedger(raw_df.sparkSession, f"{path}/loaded")
    has_loaded = False
    for batch in ledger.due(raw_df, until):
        batch_df = batch.of(raw_df, col("landed_at"))
        progress = {"ledger_batch": batch.number}
        if table.version().progress != progress and not batch_df.isEmpty():
            table.merge(totals(clean_payments(batch_df)), add_up, progress)
            has_loaded = True
        ledger.finish(batch)
    return has_loaded
