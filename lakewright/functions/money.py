"""Exact monetary arithmetic. Sales amounts are always decimals, so totals never depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_multiply, try_subtract

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def net_of_discount(gross: Column, discount: Column) -> Column:
    """Subtract the discount from the gross amount, treating a null discount as zero."""
    return (gross - coalesce(discount, lit(0))).try_cast(AMOUNT_TYPE)


def net_from_cents(
    quantity: Column, unit_price_cents: Column, discount_cents: Column
) -> Column:
    """Return quantity times unit price minus discount in major currency units, or null on overflow."""
    gross_cents = try_multiply(
        quantity.cast("decimal(19,0)"), unit_price_cents.cast("decimal(19,0)")
    )
    net_cents = try_subtract(
        gross_cents, coalesce(discount_cents, lit(0)).cast("decimal(19,0)")
    )
    return (net_cents.try_cast("decimal(18,0)") * expr("0.01BD")).cast(AMOUNT_TYPE)


def sum_money(column: str) -> Column:
    """Sum a monetary column exactly, keeping its name. Return 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0)).cast(TOTAL_TYPE).alias(column)


def sum_counts(column: str) -> Column:
    """Sum an integer column, keeping its name. Return 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0)).alias(column)
