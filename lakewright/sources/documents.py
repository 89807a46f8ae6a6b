"""Strict parsing of JSON documents against an explicit schema.

Plain ``from_json`` ignores trailing content after the first value, and cannot distinguish a truncated
document from one with a type mismatch. Both matter for error reporting.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    to_json,
    try_element_at,
    try_parse_json,
    when,
)

from lakewright.functions.cleaning import is_true
from lakewright.operators.projection import compute_once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Random sentinels, generated per application so that input documents cannot spoof them.
_OPENING, _CLOSING, _NUMBER_MARK = (secrets.token_hex(8) for _ in range(3))

_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-0-9][-+.0-9eE]*+)'


def parse_documents(df: DataFrame, json_text: Column, schema: str) -> DataFrame:
    """Add ``is_json`` (whether ``json_text`` is exactly one JSON value) and ``document`` (parsed as ``schema``).

    Fields that cannot be cast to their declared type are null. Each input is parsed inside a wrapper
    object with two sentinel keys. Input that is truncated or escapes the wrapper either loses one of
    these keys or adds a third. The few inputs that do not match the schema fall back to variant parsing,
    which is several times slower but accepts any valid JSON.

    Duplicate keys keep the last value. Variants need ``allowDuplicateKeys`` for that, so it is enabled on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = concat(
        lit(f'{{"parts":{{"{_OPENING}":['), json_text, lit(f'],"{_CLOSING}":[]}}}}')
    )
    wrapper_schema = f"struct<parts: map<string, array<{schema}>>, misfit: string>"
    typed_df = compute_once(
        df, _frame=from_json(wrapped_json, wrapper_schema, _OPTIONS)
    )

    corrupt_record = col("_frame.misfit")
    fallback = try_parse_json(corrupt_record).try_cast(wrapper_schema)["parts"]
    parsed_df = compute_once(
        typed_df,
        _frame=when(corrupt_record.isNull(), col("_frame.parts")).otherwise(fallback),
    )

    values, end_sentinel = (
        try_element_at("_frame", lit(key)) for key in (_OPENING, _CLOSING)
    )
    is_json = is_true(
        (size("_frame") == 2) & end_sentinel.isNotNull() & (size(values) == 1)
    )
    return parsed_df.select(
        *df.columns,
        is_json.alias("is_json"),
        when(is_json, get(values, 0)).alias("document"),
    )


def parse_json_lossless(json_text: Column) -> Column:
    """Parse valid JSON into a variant, encoding numbers as tagged strings to avoid rounding and overflow.

    Use ``to_json_lossless`` to serialize the result with the original numbers.
    """
    return try_parse_json(
        regexp_replace(json_text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARK}$2"')
    )


def to_json_lossless(variant: Column) -> Column:
    return regexp_replace(to_json(variant), f'"{_NUMBER_MARK}([^"]*+)"', "$1")
