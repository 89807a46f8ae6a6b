"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from lakewright.workspace import materialize, materialize_with_count


def materialize_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and materialize with a partition ID (``_range``) and row ID (``_serial``).

    Partition IDs follow the sort order, and row IDs are consecutive within a partition. Spark resamples
    the range boundaries on each evaluation, so the IDs are only stable once materialized.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "ranges",
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_name: str = "row_index"
) -> DataFrame:
    """Prepend a consecutive, 0-based row index ordered by ``order_by``."""
    partitioned = materialize_range_partitions(df, order_by)
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    n_preceding = 0
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = n_preceding - first_row_id
        n_preceding += n_rows
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), col("_range"))
    return partitioned.select((col("_serial") + offset).alias(index_name), *df.columns)


def preview(
    df: DataFrame, order_by: Sequence[str], n: int = 5, total_name: str = "n_rows"
) -> DataFrame:
    """Return the first and last ``n`` rows, without overlap, with their row index and the total row count.

    ``order_by`` must uniquely identify a row.
    """
    materialized, total = materialize_with_count(df, "preview")
    row = struct(*order_by, *(name for name in df.columns if name not in order_by))

    def add_index(subset: DataFrame, first_index: int) -> DataFrame:
        exploded = subset.agg(sort_array(collect_list(row)).alias("rows")).select(
            posexplode("rows")
        )
        index = (col("pos").cast("bigint") + first_index).alias("row_index")
        return exploded.select(
            index, *(col("col")[name].alias(name) for name in df.columns)
        )

    n_tail = max(0, min(n, total - n))
    head = add_index(materialized.orderBy(*order_by).limit(n), 0)
    tail = add_index(
        materialized.orderBy(*map(desc, order_by)).limit(n_tail), total - n_tail
    )
    return head.unionByName(tail).withColumn(total_name, lit(total).cast("bigint"))
