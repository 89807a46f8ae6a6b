"""Publish payments as SQL tables and JSON records."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from lakewright.functions.cleaning import finite_or_null
from lakewright.operators.profiling import type_name
from lakewright.plans.payments.cleaning import (
    PAYMENT_COLUMNS,
    PAYMENT_SCHEMA,
    clean_payments,
    cleaning_expressions,
)
from lakewright.plans.payments.loading import validate_payment_files, quarantine_lines
from lakewright.plans.payments.summary import (
    SUMMARY_KEYS,
    filter_valid_summary_keys,
    additive_measures,
    with_mean,
)
from lakewright.sources.catalog import publish_table
from lakewright.sources.sinks import overwrite_json
from lakewright.workspace import materialize, observe_metrics

log = logging.getLogger(__name__)

EXPORT_DECIMALS = 10


class ColumnCounts(NamedTuple):
    column_name: str
    data_type: str
    n_rows: int
    n_null: int


class PublishedSummary(NamedTuple):
    summary: DataFrame
    rejected_lines: DataFrame
    before_cleaning: list[ColumnCounts]
    after_cleaning: list[ColumnCounts]


def _aggregate_and_profile_lines(
    validated_lines: DataFrame,
) -> tuple[DataFrame, list[ColumnCounts], list[ColumnCounts]]:
    """Materialize totals and count nulls in accepted lines before and after cleaning, in a single pass.

    Rejected lines are grouped separately by the ``rejection`` struct. Duplicates are only merged within
    a partition, so each group stays small enough for one task to expand and write.
    """
    rejection = struct(
        "object_key", "reason", "line", spark_partition_id().alias("task")
    )
    lines = validated_lines.select(
        when(col("reason").isNotNull(), rejection).alias("rejection"),
        *(col(name).alias(f"raw_{name}") for name in PAYMENT_COLUMNS),
        *PAYMENT_COLUMNS,
    ).withColumns(cleaning_expressions())
    null_counts = {
        f"{name}_nulls": count_if(col(name).isNull()) for name in lines.columns[1:]
    }
    aggregates = lines.groupBy("rejection", *SUMMARY_KEYS).agg(
        *additive_measures(),
        *(count.alias(name) for name, count in null_counts.items()),
    )

    is_accepted = col("rejection").isNull()
    aggregates, observation = observe_metrics(
        aggregates,
        **{
            name: F.sum(when(is_accepted, col(name)))
            for name in ("n_rows", *null_counts)
        },
    )
    materialized = materialize(aggregates.drop(*null_counts), "payments")
    metrics = {name: total or 0 for name, total in observation.get.items()}

    def get_column_counts(prefix: str) -> list[ColumnCounts]:
        return [
            ColumnCounts(
                name,
                type_name(lines.schema[prefix + name]),
                metrics["n_rows"],
                metrics[f"{prefix}{name}_nulls"],
            )
            for name in PAYMENT_COLUMNS
        ]

    return materialized, get_column_counts("raw_"), get_column_counts("")


def publish_summary(
    spark: SparkSession,
    landing_path: str,
    output_dir: str,
    table: str,
    strict: bool = False,
) -> PublishedSummary:
    """Summarize the payment CSV files in a landing zone and publish the result as a SQL table.

    Table data is written to ``output_dir/summary`` and rejected lines to ``output_dir/quarantine``. In
    strict mode, a rejected line fails the job before the table is modified. The files are parsed once,
    and only partial aggregates and rejected lines are shuffled.
    """
    aggregates, raw_counts, clean_counts = _aggregate_and_profile_lines(
        validate_payment_files(spark, landing_path)
    )
    for stage, column_counts in (("before", raw_counts), ("after", clean_counts)):
        log.info("payments %s cleaning:\n%s", stage, "\n".join(map(str, column_counts)))

    is_accepted = col("rejection").isNull()
    rejects = aggregates.filter(~is_accepted).select(
        "rejection.*", explode(sequence(lit(1), "n_rows"))
    )
    quarantined = quarantine_lines(rejects, f"{output_dir}/quarantine", strict)
    summary = with_mean(
        filter_valid_summary_keys(aggregates.filter(is_accepted).drop("rejection"))
    )
    return PublishedSummary(
        publish_table(summary, f"{output_dir}/summary", table),
        quarantined,
        raw_counts,
        clean_counts,
    )


def publish_detail(raw_df: DataFrame, output_dir: str, table: str) -> DataFrame:
    """Clean all payments and publish them as a SQL table stored in ``output_dir/detail``."""
    return publish_table(clean_payments(raw_df), f"{output_dir}/detail", table)


def count_by_status(detail: DataFrame) -> DataFrame:
    """Count distinct payments (``cantidad``) per merchant and status to validate the detail table."""
    return detail.sparkSession.sql(
        "SELECT name, status, COUNT(DISTINCT id) AS cantidad FROM {detail} GROUP BY name, status",
        detail=detail,
    )


def export_json(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write cleaned payments as JSON Lines and read them back with dates as strings.

    Infinite amounts become null because JSON cannot represent them.
    """
    overwrite_json(
        clean_payments(raw_df).withColumn(
            "amount", F.round(finite_or_null(col("amount")), EXPORT_DECIMALS)
        ),
        output_dir,
    )
    return raw_df.sparkSession.read.schema(PAYMENT_SCHEMA).json(
        output_dir, mode="FAILFAST"
    )
