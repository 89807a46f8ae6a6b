"""Column expressions for cleaning missing and invalid values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, when


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def fill_numeric(value: Column, default: float = 0.0) -> Column:
    """Replace null and NaN with ``default``."""
    return coalesce(nan_to_null(value), lit(default))


def replace_sentinels(text: Column, sentinels: Sequence[str], label: str) -> Column:
    """Replace values that exactly match one of ``sentinels`` with ``label``."""
    return when(text.isin(*sentinels), label).otherwise(text)


def fill_category(text: Column, label: str) -> Column:
    return coalesce(text, lit(label))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def is_true(flag: Column) -> Column:
    """Return whether a nullable flag is true, treating null as false."""
    return flag.eqNullSafe(True)
