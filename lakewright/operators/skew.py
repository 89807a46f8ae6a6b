"""Joins and writes that stay parallel when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from lakewright.workspace import materialize

# A key is hot if it has at least HOT_KEY_ROWS rows. Any key outside the top MAX_HOT_KEYS holds under
# 0.4% of the rows, and adaptive query execution (AQE) handles the remaining skew.
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 256

# Approximate minimum size of a Spark file split.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Inputs up to this size are safe to process in a single task.
_SINGLE_TASK_BYTES = 64 * 1024 * 1024
# Materialized key sets up to this size are broadcast to filter a table without shuffling it.
SMALL_KEY_SET_BYTES = 16 * 1024 * 1024
# Per-task limit on the materialized build side of a shuffle hash join, which unlike a sort cannot spill.
_HASHED_BYTES_PER_TASK = 4 * 1024 * 1024


def _estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For materialized data, this is the file size."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame, min_threshold_bytes: int = 0) -> bool:
    """Return whether ``table`` is within the session's auto-broadcast threshold.

    Callers that broadcast explicitly can raise the threshold to ``min_threshold_bytes``, unless
    broadcasts are disabled.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold >= 0 and _estimate_size_bytes(table) <= max(
        threshold, min_threshold_bytes
    )


def is_small_input(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the optimizer's estimate of the total input size is below ``threshold_bytes``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return (
        sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
        < threshold_bytes
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _leaves_cores_idle(df: DataFrame) -> bool:
    """Return whether Spark's size-based splitting would give ``df`` fewer tasks than there are cores."""
    return not df.isStreaming and is_small_input(
        df, _get_default_parallelism(df) * _MIN_SPLIT_BYTES
    )


def repartition_small_input(documents: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small compressed input that is expensive to parse. Large inputs are returned unchanged."""
    return (
        documents.repartition(_get_default_parallelism(documents), *unique_key)
        if _leaves_cores_idle(documents)
        else documents
    )


def gather_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Shuffle before a write partitioned by ``columns`` to reduce the number of files per partition.

    AQE splits large partitions across tasks. It would also coalesce all partitions of a small table
    into one task, so small tables are explicitly repartitioned across the cores instead.
    """
    is_small = _leaves_cores_idle(df) and is_small_input(df, _SINGLE_TASK_BYTES)
    return (
        df.repartition(_get_default_parallelism(df), *columns)
        if is_small
        else df.hint("rebalance", *columns)
    )


def _salt(df: DataFrame) -> Column:
    """Return a salt that distributes even identical rows and is stable when a lost partition is recomputed.

    The salt is the partition ID. Small inputs have too few partitions, so row values are hashed in as well.
    """
    if not _leaves_cores_idle(df):
        return spark_partition_id()
    hash_columns = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    )
    return F.hash(spark_partition_id(), *hash_columns)


class SaltedRows:
    """The large side of one or more joins, with its hot keys (including null) salted."""

    def __init__(self, df: DataFrame, on: Sequence[str]):
        self.rows, self.on = df, list(on)
        counts = (
            df.groupBy(xxhash64(*on).alias("code"))
            .count()
            .filter(col("count") >= HOT_KEY_ROWS)
        )
        self.hot_codes = [
            row.code for row in counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
        ]

    def join(self, table: DataFrame, how: str) -> DataFrame:
        """Perform a salted inner, left, semi or anti join. Only the hot-key rows of ``table`` are replicated."""
        if not self.hot_codes:
            return self.rows.join(table, self.on, how)
        n_salts = 2 * _get_shuffle_partitions(self.rows)
        is_hot = xxhash64(*self.on).isin(self.hot_codes)
        salted = self.rows.withColumn(
            "_slice", when(is_hot, pmod(_salt(self.rows), n_salts)).otherwise(0)
        )
        replicated = table.withColumn(
            "_slice", explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
        )
        return salted.join(replicated, [*self.on, "_slice"], how).drop("_slice")


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    store_rows: bool = False,
    hashed: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup ``table`` with one row per key.

    A table within the broadcast threshold is joined directly. Otherwise hot keys are detected and salted,
    which scans ``df`` twice: set ``store_rows`` to materialize it if it is expensive to compute.
    Set ``hashed`` for a materialized table to use a shuffle hash join, which avoids sorting either side,
    provided the table's size per task is small.
    """
    if fits_broadcast(table):
        return df.join(table, list(on), how)
    if (
        hashed
        and _estimate_size_bytes(table)
        <= _get_shuffle_partitions(df) * _HASHED_BYTES_PER_TASK
    ):
        table = table.hint("shuffle_hash")
    return SaltedRows(materialize(df, "lookup") if store_rows else df, on).join(
        table, how
    )


def among(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi join ``df`` to materialized ``keys``, or anti join with ``left_anti``.

    Small key sets are broadcast to avoid a shuffle.
    """
    if fits_broadcast(keys, SMALL_KEY_SET_BYTES):
        return df.join(broadcast(keys), keys.columns, how)
    return lookup(df, keys, keys.columns, how)
