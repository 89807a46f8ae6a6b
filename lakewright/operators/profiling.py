"""Table profiling. Each profile scans its table once, regardless of the number of columns or rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructField

from lakewright.operators.projection import single_row

# 2^14 registers give a standard error of 0.8% with a sketch of at most 16 KB.
SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def type_name(field: StructField) -> str:
    return field.dataType.simpleString().removesuffix("_ntz")


def _aggregate_and_unpivot(
    grouped: DataFrame | GroupedData,
    keys: Sequence[str],
    agg_specs: Sequence[Mapping[str, Column]],
) -> DataFrame:
    """Run a single aggregation and unpivot each mapping of named aggregates into a row."""
    structs = array(
        *(
            struct(*(expr.alias(name) for name, expr in spec.items()))
            for spec in agg_specs
        )
    )
    return grouped.agg(structs.alias("entries")).select(*keys, inline("entries"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal, data type, and total, non-null and null counts."""
    agg_specs = [
        {
            "ordinal": lit(ordinal),
            "column_name": lit(field.name),
            "data_type": lit(type_name(field)),
            "n_rows": count("*"),
            "n_filled": count(field.name),
        }
        for ordinal, field in enumerate(df.schema)
    ]
    return _aggregate_and_unpivot(df, [], agg_specs).withColumn(
        "n_null", col("n_rows") - col("n_filled")
    )


def column_statistics(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, data type, null count and, for atomic types, approximate distinct count."""
    agg_specs = [
        {
            "column_name": lit(field.name),
            "ordinal": lit(ordinal),
            "data_type": lit(field.dataType.simpleString()),
            "n_rows": count("*"),
            "n_null": count("*") - count(field.name),
            "approx_distinct": (
                hll_sketch_estimate(distinct_sketch(col(field.name)))
                if isinstance(field.dataType, AtomicType)
                else lit(None).cast("bigint")
            ),
        }
        for ordinal, field in enumerate(df.schema)
    ]
    return _aggregate_and_unpivot(df, [], agg_specs)


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's non-null count, distinct count and mode (the smallest value on a tie)."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    column_names = single_row(df.sparkSession, column_name=explode(lit(list(columns))))
    counts = (
        unpivoted.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(count("value").alias("n"))
    )
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("n_filled"),
        count("value").alias("n_unique"),
        min_by("value", struct(-col("n"), "value")).alias("top_value"),
        F.max("n").alias("top_count"),
    )


def predicate_rates(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return the count and fraction of matching rows for each group and named predicate."""
    agg_specs = [
        {"rule": lit(name), "n_rows": count("*"), "n_hits": count(when(condition, 1))}
        for name, condition in rules.items()
    ]
    rates = _aggregate_and_unpivot(df.groupBy(*keys), keys, agg_specs)
    return rates.withColumn("rate", try_divide("n_hits", "n_rows"))
