"""Parse landed CSV lines and JSON record files into typed rows, flagging input that cannot be parsed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, forall, get, size, when
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from lakewright.functions.cleaning import first_matching_label
from lakewright.functions.delimited import (
    field_value,
    split_fields,
    to_bigint,
    to_double,
)
from lakewright.operators.projection import compute_once
from lakewright.sources.documents import parse_documents

_STRICT_PARSERS = {DoubleType(): to_double, LongType(): to_bigint}


def validate_csv_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines from CSV files with headers and validate them against ``schema``.

    Returns ``object_key``, ``reason``, ``line`` and the schema's columns, which are only valid where
    ``reason`` is null. Lines with too few fields are padded. A line can be rejected as ``too_many_fields``
    or ``bad_<column>``; a file with a mismatched header produces only a single ``bad_header`` row.
    """
    bad_header = col("header") != ",".join(schema.names)
    split_df = compute_once(
        lines_df.filter(bad_header == col("line").isNull()),
        fields=split_fields(col("line")),
    )
    raw_values = {
        name: field_value(get("fields", index))
        for index, name in enumerate(schema.names)
    }
    typed_values = {
        field.name: (
            _STRICT_PARSERS[field.dataType](raw_values[field.name])
            if field.dataType in _STRICT_PARSERS
            else raw_values[field.name].try_cast(field.dataType)
        )
        for field in schema
        if field.dataType != StringType()
    }
    reason = first_matching_label(
        {
            "bad_header": bad_header,
            "too_many_fields": size("fields") > len(schema),
            **{
                f"bad_{name}": col(name).isNull() & raw_values[name].isNotNull()
                for name in typed_values
            },
        }
    )
    return compute_once(split_df, **typed_values).select(
        "object_key",
        reason.alias("reason"),
        coalesce("line", "header").alias("line"),
        *(
            col(name) if name in typed_values else raw_value.alias(name)
            for name, raw_value in raw_values.items()
        ),
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNull()).drop("reason", "line")


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNotNull()).select(
        "object_key", "reason", "line"
    )


def read_json_arrays(objects_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file into ``records`` using ``schema``; null unless the file is one complete array of objects."""
    parsed_df = parse_documents(
        objects_df, col("body"), ArrayType(schema).simpleString()
    )
    has_only_objects = forall("document", lambda record: record.isNotNull())
    return parsed_df.select(
        "object_key", when(has_only_objects, col("document")).alias("records")
    )
