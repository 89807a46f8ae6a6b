"""Reconciliation checks that fail a job before its tables are consumed downstream."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakewright.errors import IntegrityCheckError
from lakewright.operators.projection import union_all


def require_matching_totals(
    description: str, expected: Mapping[str, Any], actual: Mapping[str, Any]
) -> None:
    if dict(expected) != dict(actual):
        raise IntegrityCheckError(
            f"{description}: expected {dict(expected)}, found {dict(actual)}"
        )


def require_referential_integrity(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Fail unless every fact and dimension key is non-null and matches exactly one row in its dimension.

    ``dimensions`` maps each key column to its dimension table. All are checked in one scan and one shuffle.
    """
    fact_keys = fact.unpivot([], list(dimensions), "key_column", "key").withColumn(
        "n_members", lit(0)
    )
    dim_keys = (
        dimension.select(
            lit(name).alias("key_column"),
            col(name).alias("key"),
            lit(1).alias("n_members"),
        )
        for name, dimension in dimensions.items()
    )
    counts = (
        union_all([fact_keys, *dim_keys])
        .groupBy("key_column", "key")
        .agg(F.sum("n_members").alias("n_members"))
    )
    violation = counts.filter((col("n_members") != 1) | col("key").isNull()).first()
    if violation:
        raise IntegrityCheckError(
            f"{violation.key_column} {violation.key} has {violation.n_members} rows in its dimension"
        )
