"""Deduplication and top-N selection per group. Map-side reduction keeps shuffles small for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, max_by, size, sort_array, struct

from lakewright.functions.cleaning import is_true


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values in each group. Nulls sort lowest.

    ``extra_aggs`` are additional aggregates over the group. Tied rows must be exact duplicates.
    """
    value_columns = [name for name in df.columns if name not in keys]
    max_row = max_by(struct(*value_columns), struct(*order_by)).alias("_winner")
    grouped = df.groupBy(*keys).agg(max_row, *extra_aggs)
    return grouped.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns),
        *grouped.columns[len(keys) + 1 :],
    )


def drop_deleted(df: DataFrame, flag_column: str = "is_deleted") -> DataFrame:
    """Filter out soft-deleted rows. Call this after deduplication, or an older version of the key reappears."""
    return df.filter(~is_true(col(flag_column))).drop(flag_column)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies limits of up to 1,000 before the shuffle, so each task sends at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def collect_small_groups(
    df: DataFrame, keys: Sequence[str], member_column: str, limit: int
) -> DataFrame:
    """Return one row, with a sorted ``members`` array, for each group of at most ``limit`` rows.

    At most ``limit + 1`` rows are collected per group, which is enough to detect an oversized group.
    """
    grouped = top_n_per_group(df, keys, [member_column], limit + 1).groupBy(*keys)
    return grouped.agg(sort_array(collect_list(member_column)).alias("members")).filter(
        size("members") <= limit
    )
