"""Exact descriptive statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here values are counted,
range-partitioned and ranked per partition, so a group can span the whole cluster.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    floor,
    sqrt,
    try_divide,
    when,
)

from lakewright.operators.ordering import materialize_range_partitions
from lakewright.operators.projection import union_all

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], tallies: Collection[str]
) -> DataFrame:
    """Add each value's inclusive cumulative count within its group (``n_upto``), and the group's size and mean.

    Each range partition of a group gets a header row with a null value and the count of values in
    preceding partitions. The header sorts first, so its statistics propagate through the running window.
    Only the header carries the partition's ``tallies``.
    """
    range_totals = counts.groupBy(*keys, "_range").agg(
        F.sum(col("value") * col("n")).alias("sum"),
        *(F.sum(name).alias(name) for name in ("n", *tallies)),
    )
    group_window = Window.partitionBy(*keys).orderBy("_range")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    header_rows = range_totals.select(
        *keys,
        "_range",
        (F.sum("n").over(group_window) - col("n")).alias("n_before"),
        F.sum("n").over(full_group_window).alias("n_values"),
        try_divide(
            F.sum("sum").over(full_group_window), F.sum("n").over(full_group_window)
        ).alias("mean"),
        *tallies,
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    values = counts.filter(col("value").isNotNull()).select(
        *keys, "_range", "value", "n"
    )
    return union_all([values, header_rows]).select(
        *keys,
        "value",
        "n",
        F.sum(coalesce("n", "n_before")).over(running_window).alias("n_upto"),
        first("n_values").over(running_window).alias("n_values"),
        first("mean").over(running_window).alias("mean"),
        *tallies,
    )


def _quantile(probability: float) -> Column:
    """Aggregate ranked values into a quantile by linear interpolation at position ``probability * (n - 1)``."""
    position = (col("n_values") - 1) * probability
    lower = F.min(when(col("n_upto") > floor(position), col("value")))
    upper = F.min(when(col("n_upto") > ceil(position), col("value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - floor(position))
    )


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float] = QUARTILES,
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``n_values``, ``mean``, sample ``std``, ``min_value``, the quantiles and ``max_value`` per group.

    Null values are ignored, but their groups still appear in the result. ``tallies`` are additional count
    aggregates computed in the same pass, and may reference the ``value`` column.
    """
    tallies = tallies or {}
    counts = (
        df.withColumn("value", value)
        .groupBy(*keys, "value")
        .agg(
            count("value").alias("n"),
            *(expr.alias(name) for name, expr in tallies.items()),
        )
    )
    n_values = F.max("n_values")
    minimum = F.min("value")
    maximum = F.max("value")
    sum_squares = when(minimum == maximum, 0.0).otherwise(
        F.sum(col("n") * (col("value") - col("mean")) ** 2)
    )
    return (
        _add_cumulative_counts(
            materialize_range_partitions(counts, [*keys, "value"]), keys, tallies
        )
        .groupBy(*keys)
        .agg(
            n_values.alias("n_values"),
            F.max("mean").alias("mean"),
            when(n_values > 1, sqrt(sum_squares / (n_values - 1))).alias("std"),
            minimum.alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            maximum.alias("max_value"),
            *(F.sum(name).alias(name) for name in tallies),
        )
    )
