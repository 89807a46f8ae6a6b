"""Column expressions for parsing comma-separated lines.

``from_csv`` needs the schema in advance and cannot distinguish a line with too few fields, which is padded, from
one with too many, which is rejected. Splitting lines into arrays preserves the exact field count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

# Strings treated as null: the default NA values in pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_COMMA_AND_FIELD = r',(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*+))'
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER = r"\A[+-]?[0-9]++\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Quoted fields may contain commas and doubled quotes.

    For lines with quotes, delimiters are first replaced with newlines, which cannot occur within a line.
    """
    separated = substr(
        regexp_replace(concat(lit(","), line), _COMMA_AND_FIELD, "\n$1$2"), lit(2)
    )
    unquoted = split(replace(separated, lit('""'), lit('"')), "\n")
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def field_value(field: Column) -> Column:
    """Replace missing-value tokens with null, without trimming whitespace."""
    return when(~field.isin(*MISSING_TOKENS), field)


def to_double(text: Column) -> Column:
    """Parse a decimal number as a double. Return null for other input, such as ``inf``, ``1d`` or `` 1``."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def to_bigint(text: Column) -> Column:
    """Parse an optionally signed digit string as a bigint. Return null for invalid input or overflow."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def is_boolean(text: Column) -> Column:
    return text.rlike(r"\A(?i:true|false)\z")
