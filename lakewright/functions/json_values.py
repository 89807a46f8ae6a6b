"""Column expressions for parsing serialized JSON values of unknown type.

Unlike a typed column, a JSON string distinguishes a missing key (SQL null) from an explicit ``null``, and
``"1"`` from ``1``. Use ``to_json`` to serialize a variant.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, when

# Falsy JSON values, as serialized by Spark.
_FALSE_TEXTS = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def json_type(sql_type: Column) -> Column:
    """Map a type returned by ``schema_of_variant`` to its JSON type name."""
    return (
        when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.isNotNull(), "number")
    )


def to_integer(text: Column) -> Column:
    """Parse a JSON number (truncated toward zero) or digit string as an integer. Return null otherwise."""
    from_number = coalesce(
        text.try_cast("bigint"), text.try_cast("decimal(38,19)").try_cast("bigint")
    )
    from_string = btrim(text, lit('"')).try_cast("bigint")
    has_numeric_prefix = F.ascii(text).between(ord("-"), ord("9"))
    return when(has_numeric_prefix, from_number).when(
        text.rlike(r'\A"[0-9]++"\z'), from_string
    )


def to_boolean(text: Column) -> Column:
    """Return a JSON value's truthiness. Missing, null, false, zero and empty values are false; ``"0"`` is true."""
    return coalesce(~text.isin(*_FALSE_TEXTS), lit(False))
