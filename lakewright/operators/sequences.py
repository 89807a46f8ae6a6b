"""Skew-resistant window operations that avoid sending all rows of a key to one task.

The caller supplies ``bucket``, an expression that is non-decreasing in ``order_by``, such as the date
of a timestamp. Windows are partitioned by key and bucket. Only the boundary rows, at most two per
bucket, go through a second window over the whole key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
    when,
)

from lakewright.operators.projection import union_all


def integer_bucket(df: DataFrame, column: str) -> Column:
    """Return a bucket expression for an integer ordering column, such as a log position.

    Bucket width scales with the square root of the row count, so a key's rows per bucket and its
    number of buckets both grow as O(sqrt(n)): millions for a trillion rows.
    """
    return shiftright(column, df.count().bit_length() // 2 + 4)


def _with_neighbour(
    df: DataFrame,
    key: str,
    order_by: str,
    bucket: Column,
    fields: Sequence[str],
    name: str,
    offset: int,
) -> DataFrame:
    bucket_window = Window.partitionBy(key, bucket).orderBy(order_by)
    key_window = Window.partitionBy(key).orderBy(order_by)
    neighbour = lead(struct(*fields), offset)
    windowed = df.withColumns(
        {
            name: neighbour.over(bucket_window),
            "_opposite": lag(order_by, offset).over(bucket_window),
        }
    )
    is_boundary = col(name).isNull() | col("_opposite").isNull()
    boundary_rows = windowed.filter(is_boundary).withColumn(
        name, coalesce(name, neighbour.over(key_window))
    )
    return windowed.filter(~is_boundary).unionByName(boundary_rows).drop("_opposite")


def with_previous(
    df: DataFrame, key: str, order_by: str, bucket: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of ``fields`` from the key's prior row, or null. ``order_by`` must be unique per key."""
    return _with_neighbour(df, key, order_by, bucket, fields, "previous", -1)


def with_next(
    df: DataFrame, key: str, order_by: str, bucket: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a ``next`` struct of ``fields`` from the key's next row, or null. ``order_by`` must be unique per key."""
    return _with_neighbour(df, key, order_by, bucket, fields, "next", 1)


def runs(
    df: DataFrame, key: str, order_by: str, bucket: Column, state: Column
) -> DataFrame:
    """Collapse each key's consecutive rows with null-safe equal ``state`` into one row (gaps and islands).

    Returns the key, ``state``, ``run_start`` (the first ``order_by`` value), ``run_end`` (the next run's
    start, or null) and ``n_rows``. ``order_by`` must be unique per key.
    """
    df = df.select(key, order_by, bucket.alias("_block"), state.alias("state"))

    def flag_run_start(window: Window) -> Column:
        return (~lag(struct("state")).over(window).eqNullSafe(struct("state"))).cast(
            "int"
        )

    bucket_window = Window.partitionBy(key, "_block").orderBy(order_by)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = df.withColumns(
        {
            "_opens": flag_run_start(bucket_window),
            "_at": row_number().over(bucket_window),
            "_size": count("*").over(full_bucket_window),
        }
    ).filter(col("_opens") == 1)
    bucket_runs = run_starts.select(
        key,
        "state",
        col(order_by).alias("run_start"),
        lead(order_by).over(bucket_window).alias("run_end"),
        (
            coalesce(lead("_at").over(bucket_window), col("_size") + 1) - col("_at")
        ).alias("n_rows"),
        "_at",
    )

    is_boundary = (col("_at") == 1) | col("run_end").isNull()
    key_window = Window.partitionBy(key).orderBy("run_start")
    merged_runs = (
        bucket_runs.filter(is_boundary)
        .withColumn("run_end", coalesce("run_end", lead("run_start").over(key_window)))
        .withColumn(
            "_opens", when(col("_at") == 1, flag_run_start(key_window)).otherwise(1)
        )
        .withColumn("_run", F.sum("_opens").over(key_window))
        .groupBy(key, "_run", "state")
        .agg(
            F.min("run_start").alias("run_start"),
            max_by("run_end", "run_start").alias("run_end"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    return (
        bucket_runs.filter(~is_boundary)
        .drop("_at")
        .unionByName(merged_runs.drop("_run"))
    )


def as_of(
    events: DataFrame, versions: DataFrame, key: str, order_by: str, bucket: Column
) -> DataFrame:
    """As-of join each event to its key's latest version at or before it, with nulls if there is none.

    Events and versions are unioned and forward-filled rather than joined, so the cost per key is the sum
    of their row counts, not the product. Versions must be unique per key and ``order_by`` value.
    """
    value_columns = [name for name in versions.columns if name not in (key, order_by)]
    combined = union_all(
        [
            versions.select(
                key,
                order_by,
                struct(*value_columns).alias("_version"),
                lit(False).alias("_is_event"),
            ),
            events.withColumn("_is_event", lit(True)),
        ]
    ).withColumn("_block", bucket)

    prior_buckets_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_versions = (
        combined.groupBy(key, "_block")
        .agg(
            max_by("_version", when(~col("_is_event"), col(order_by))).alias("_version")
        )
        .withColumn(
            "_version", last("_version", ignorenulls=True).over(prior_buckets_window)
        )
    )

    running_window = (
        Window.partitionBy(key, "_block")
        .orderBy(order_by, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = union_all([combined, prior_versions]).withColumn(
        "_version", last("_version", ignorenulls=True).over(running_window)
    )
    return filled.filter("_is_event").select(*events.columns, "_version.*")
