"""Helpers for DataFrame projections and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct

from lakewright.functions.dates import normalize_date


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating expensive expressions such as parsing only once.

    The optimizer inlines a regular column's expression into every filter that references it. It
    cannot push a filter through a generator, so these columns are emitted by a single-row generator.
    """
    if not columns:
        return df
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(values))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def single_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """Evaluate ``columns`` on a single-row, single-partition DataFrame."""
    return spark.range(1, numPartitions=1).select(
        *(expr.alias(name) for name, expr in columns.items())
    )


def parse_timestamp_if_present(
    df: DataFrame, column: str, formats: Sequence[str]
) -> DataFrame:
    """Parse a string column as timestamps if the column exists."""
    return (
        df.withColumn(column, normalize_date(col(column), formats))
        if column in df.columns
        else df
    )
