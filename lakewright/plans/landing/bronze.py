"""Ingest landed CSV files into the bronze layer as complete records, regardless of their schema.

A field that starts with a quote extends to its closing quote and may contain commas, doubled quotes and line breaks.
Record boundaries can therefore only be found by parsing from the start, so each file is read by a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    col,
    concat,
    count,
    element_at,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from lakewright.errors import RejectedInputError
from lakewright.functions.cleaning import first_matching_label
from lakewright.functions.delimited import field_value
from lakewright.operators.projection import compute_once
from lakewright.operators.skew import repartition_small_input
from lakewright.sources.landing import read_objects
from lakewright.sources.sinks import replace_parquet
from lakewright.workspace import materialized, observe_metrics

_QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)'
_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _split_raw_fields(record: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def _unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is kept unchanged."""
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)\A{_QUOTED_TEXT_PATTERN}"(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def split_records(objects: DataFrame) -> DataFrame:
    """Split each ``body`` into one row per non-empty CSV record, with the header as record 0.

    A record with an unclosed quote or more fields than the header is flagged in ``problem`` and keeps its raw ``text``.
    Valid records have ``field_values``, padded to the length of ``column_names``, with missing-value markers as null.
    """
    raw_records = regexp_extract_all(
        regexp_replace("body", "\\A\ufeff", ""), lit(_RECORD_PATTERN)
    )
    files = compute_once(objects, texts=array_remove(raw_records, "")).select(
        "object_key", "texts"
    )
    files = compute_once(
        files,
        column_names=transform(_split_raw_fields(get("texts", 0)), _unquote_field),
    )
    records = files.select(
        "object_key", "column_names", posexplode("texts").alias("record_no", "text")
    )
    n_missing_fields = size("column_names") - size("fields")
    error_conditions = {
        "open_quote": element_at("fields", -1).rlike(rf"\A{_QUOTED_TEXT_PATTERN}\z"),
        "too_many_fields": n_missing_fields < 0,
    }
    padded_values = concat(
        transform("fields", lambda field: field_value(_unquote_field(field))),
        array_repeat(lit(None).cast("string"), n_missing_fields),
    )
    values = when(col("record_no") == 0, col("column_names")).otherwise(padded_values)
    is_valid = col("problem").isNull()
    return (
        compute_once(records, fields=_split_raw_fields(col("text")))
        .withColumn("problem", first_matching_label(error_conditions))
        .select(
            "object_key",
            col("record_no").cast("bigint"),
            "column_names",
            when(is_valid, values).alias("field_values"),
            "problem",
            when(~is_valid, col("text")).alias("text"),
        )
    )


def load_csv_files(
    spark: SparkSession, landing_dir: str, bronze_dir: str, strict: bool = False
) -> DataFrame:
    """Overwrite ``bronze_dir/records`` and ``bronze_dir/quarantine`` from a landing zone, and read back their union.

    In strict mode, a malformed record fails the run after the quarantine is written, leaving ``records`` unchanged.
    """
    files = repartition_small_input(
        read_objects(spark, landing_dir, col("object_key").endswith(".csv")),
        "object_key",
    )
    records, observation = observe_metrics(
        split_records(files), n_faulty=count("problem")
    )
    with materialized(records) as records:
        malformed_records = records.filter(col("problem").isNotNull()).drop(
            "column_names", "field_values"
        )
        quarantine = replace_parquet(malformed_records, f"{bronze_dir}/quarantine")
        if strict and observation.get["n_faulty"]:
            raise RejectedInputError(
                f"{observation.get['n_faulty']} records are faulty; they are in {bronze_dir}/quarantine"
            )
        valid_records = replace_parquet(
            records.filter(col("problem").isNull()).drop("problem", "text"),
            f"{bronze_dir}/records",
        )
    return valid_records.unionByName(quarantine, allowMissingColumns=True)
