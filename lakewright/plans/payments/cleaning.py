"""Payment schema, cleaning transformations and data quality rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakewright.functions.cleaning import (
    fill_category,
    fill_numeric,
    nan_to_null,
    replace_sentinels,
)
from lakewright.functions.dates import (
    DATE_FORMATS,
    ISO_DATE,
    matching_format_index,
    normalize_date,
    parse_timestamp,
)
from lakewright.operators.dedup import deduplicate_by_max
from lakewright.operators.skew import lookup
from lakewright.workspace import materialize

PAYMENT_COLUMNS = (
    "id",
    "name",
    "company_id",
    "amount",
    "status",
    "created_at",
    "paid_at",
)
PAYMENT_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name == "amount" else StringType())
        for name in PAYMENT_COLUMNS
    ]
)

# Invalid and null statuses are replaced with UNKNOWN_STATUS (Spanish for "unknown").
INVALID_STATUSES = ("0xFFFF", "", " ")
UNKNOWN_STATUS = "desconocido"


def cleaning_expressions(
    date_formats: Sequence[str] = (ISO_DATE,)
) -> dict[str, Column]:
    """Return the expressions that clean a raw payment's amount, status and dates, keyed by column name."""
    status = replace_sentinels(col("status"), INVALID_STATUSES, UNKNOWN_STATUS)
    return {
        "amount": fill_numeric(col("amount")),
        "status": fill_category(status, UNKNOWN_STATUS),
        "created_at": normalize_date(col("created_at"), date_formats),
        "paid_at": normalize_date(col("paid_at"), date_formats),
    }


def clean_payments(
    raw_df: DataFrame, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Fill missing amounts with 0, mark invalid statuses unknown and parse dates (null if invalid). Keep all rows."""
    return raw_df.select(*PAYMENT_COLUMNS).withColumns(
        cleaning_expressions(date_formats)
    )


def quality_violation_rules() -> dict[str, Column]:
    """Return named predicates that flag data quality violations in a raw payment."""
    missing_name = col("name").isNull()
    invalid_created_at = parse_timestamp(col("created_at")).isNull()
    return {
        "missing_id": col("id").isNull(),
        "missing_name": missing_name,
        "missing_amount": nan_to_null(col("amount")).isNull(),
        "junk_status": col("status").isNull() | col("status").isin(*INVALID_STATUSES),
        "bad_created_at": invalid_created_at,
        "lost_from_summary": missing_name | invalid_created_at,
    }


def normalize_dates(
    raw_df: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse both dates with the first matching entry in ``formats`` and report which one matched ``created_at``."""
    created_at = col("created_at")
    return raw_df.select(
        "id",
        created_at.alias("created_text"),
        normalize_date(created_at, formats).alias("created_at"),
        matching_format_index(created_at, formats).alias("created_format"),
        normalize_date(col("paid_at"), formats).alias("paid_at"),
    )


def deduplicate_payments(raw_df: DataFrame) -> DataFrame:
    """Return the most recently landed row per payment id, with the original row count in ``n_copies``.

    Rows with a null id are grouped by their full content, so only exact duplicates are removed. This
    also avoids the skew of sending every null id to the same task.
    """
    order_columns = [
        "landed_at",
        "paid_at",
        "status",
        "created_at",
        "name",
        "company_id",
        "amount",
    ]
    keyed_df = raw_df.withColumn(
        "content", when(col("id").isNull(), struct(*order_columns))
    )
    return deduplicate_by_max(
        keyed_df, ["id", "content"], order_columns, count("*").alias("n_copies")
    ).drop("content")


def build_canonical_name_mapping(raw_df: DataFrame) -> DataFrame:
    """Map each variant of a company's name, including null, to its most frequent non-null name."""
    company_rows = raw_df.filter(col("company_id").isNotNull())
    name_counts = materialize(
        company_rows.groupBy("company_id", "name").agg(count("*").alias("n_rows")),
        "spellings",
    )
    sort_key = struct(col("name").isNull(), -col("n_rows"), "name")
    canonical_names = name_counts.groupBy("company_id").agg(
        min_by("name", sort_key).alias("canonical_name")
    )
    return lookup(name_counts, canonical_names, ["company_id"], "inner").select(
        "company_id",
        "name",
        "canonical_name",
        "n_rows",
        (~col("name").eqNullSafe(col("canonical_name"))).alias("needs_repair"),
    )
