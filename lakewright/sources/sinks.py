"""Write plain Parquet and JSON directories that any engine can read."""

import json
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    map_from_entries,
    pmod,
    spark_partition_id,
    struct,
    try_element_at,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from lakewright.errors import TableMismatchError
from lakewright.functions.dates import ISO_MILLIS, week_start
from lakewright.operators.skew import gather_partitions
from lakewright.sources.files import Folder
from lakewright.sources.tables import empty_table
from lakewright.workspace import cached, observe_metrics

# Manifest in an append's staging directory that lists its files while they are being moved into place.
_PENDING_MOVES = "_pending.json"

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Sentinel for rows with no date. It is a Thursday and weeks start on Monday, so it cannot collide with a real week.
_UNDATED_WEEK = date(1970, 1, 1)


def _is_data_path(name: str) -> bool:
    return not name.startswith(("_", "."))


def _require_replaceable(
    spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if the target holds data that does not match this layout, to avoid overwriting a mistyped path."""
    prefix = f"{partition_by[0]}=" if partition_by else "part-"
    unexpected = [
        name
        for name in Folder(spark, folder).names()
        if _is_data_path(name) and not name.startswith(prefix)
    ]
    if unexpected:
        raise TableMismatchError(
            f"{folder} holds {unexpected[0]!r}, which no earlier output would; not replacing it"
        )


def replace_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the existing output in ``folder`` and return a DataFrame that reads the written files."""
    _require_replaceable(rows.sparkSession, folder, partition_by)
    rows.write.option("partitionOverwriteMode", "static").parquet(
        folder, "overwrite", list(partition_by)
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def overwrite_json(rows: DataFrame, folder: str) -> None:
    """Overwrite the existing output with JSON Lines, using ISO timestamps and explicit nulls."""
    _require_replaceable(rows.sparkSession, folder)
    rows.write.option("timestampNTZFormat", ISO_MILLIS).json(
        folder, "overwrite", ignoreNullFields=False
    )


def read_parquet(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Read the ``schema`` columns from an append target, or return an empty DataFrame if it does not exist yet."""
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not Folder(spark, folder).exists():
        return empty_table(spark, read_schema)
    return spark.read.schema(read_schema).parquet(folder).select(*read_schema.names)


def repartition_by_date(
    rows: DataFrame, column: str, n_rows: int, rows_per_file: int | None = None
) -> DataFrame:
    """Repartition ``n_rows`` materialized rows so that a write partitioned by date ``column`` adds one file per date.

    Each date goes to a single task. With ``rows_per_file``, larger dates are salted across several tasks and files.
    """
    if rows_per_file is None or n_rows <= rows_per_file:
        # Assign dates round-robin. With only a week's worth of dates, hashing would put several in the same task.
        epoch_day = coalesce(unix_date(column), lit(0))
        return rows.repartitionById(
            rows.sparkSession.sparkContext.defaultParallelism, epoch_day
        )
    date_hash = xxhash64(column)
    counts_df = rows.groupBy(date_hash.alias("code")).agg(
        ceil(count("*") / rows_per_file).alias("n_files")
    )
    splits_df = counts_df.filter(col("n_files") > 1).agg(
        map_from_entries(collect_list(struct("code", "n_files")))
    )
    n_files = coalesce(try_element_at(splits_df.scalar(), date_hash), lit(1))
    return rows.repartition(
        column, pmod(xxhash64(spark_partition_id(), *rows.columns), n_files)
    )


def _list_staged_files(
    target: Folder, staging: str, partition: str = ""
) -> Iterator[str]:
    for name in filter(_is_data_path, target.names(f"{staging}/{partition}")):
        yield from (
            _list_staged_files(target, staging, f"{partition}{name}/")
            if "=" in name
            else [partition + name]
        )


def _roll_back_incomplete_appends(target: Folder) -> None:
    """Move files from partially committed appends back to their staging directories, without deleting them."""
    for staging in target.stagings():
        if target.exists(manifest := f"{staging}/{_PENDING_MOVES}"):
            for name in filter(target.exists, json.loads(target.read_text(manifest))):
                target.move(name, f"{staging}/{name}")
            target.move(manifest, f"{staging}/_taken-back.json")


def append_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    run_id: str | None = None,
) -> None:
    """Append rows as an all-or-nothing write, leaving existing files unchanged. Concurrent appends are not safe.

    Files are written to a hidden staging directory and then moved into place. They are rolled back on error or,
    if the application crashes, by the next append. Passing a ``run_id`` makes the append idempotent: the run is
    recorded, so a retry completes any remaining moves without writing duplicates.
    """
    target = Folder(rows.sparkSession, folder)
    run_marker = f"_runs/{run_id}"
    _roll_back_incomplete_appends(target)
    if run_id and target.exists(run_marker):
        staging = target.read_text(run_marker)
        for name in list(_list_staged_files(target, staging)):
            target.move(f"{staging}/{name}", name)
        return
    staging = target.staging()
    try:
        rows.write.parquet(f"{target.uri}/{staging}", partitionBy=list(partition_by))
        staged_files = list(_list_staged_files(target, staging))
        if run_id:
            target.create_text(run_marker, staging)
        else:
            target.create_text(f"{staging}/{_PENDING_MOVES}", json.dumps(staged_files))
        for name in staged_files:
            target.move(f"{staging}/{name}", name)
    except BaseException:
        target.discard()
        raise
    target.discard(only=staging)


def append_new_rows(
    rows: DataFrame, folder: str, keys: Sequence[str], timestamp: Column
) -> None:
    """Append the distinct rows whose ``keys`` are not already in ``folder``, using null-safe equality.

    Rows with equal keys must be exact duplicates. Data is partitioned by the week of ``timestamp`` and sorted by key,
    so existing keys are read only from the incoming weeks, and only from row groups that overlap the incoming range
    of the leading key. They are semi-joined to the incoming keys first, so no existing rows are shuffled when the
    batch is small enough to broadcast. The call is idempotent.
    """
    spark = rows.sparkSession
    target = Folder(rows.sparkSession, folder)
    incoming_df = rows.distinct().withColumn(
        "week", coalesce(week_start(timestamp), lit(_UNDATED_WEEK))
    )

    def append(df: DataFrame) -> None:
        append_parquet(
            gather_partitions(df, "week").sortWithinPartitions("week", *keys),
            folder,
            ["week"],
        )

    _roll_back_incomplete_appends(target)
    if not any(map(_is_data_path, target.names())):
        append(incoming_df)
        return
    join_key = struct(*keys).alias("_key")
    leading_key = col(keys[0])
    with cached(incoming_df):
        weeks, min_key, max_key = incoming_df.agg(
            collect_set("week"), F.min(leading_key), F.max(leading_key)
        ).first()
        pruning_filter = col("week").isin(weeks) & (
            leading_key.between(min_key, max_key) | leading_key.isNull()
        )
        existing_df = (
            spark.read.schema(incoming_df.schema).parquet(folder).filter(pruning_filter)
        )
        matched_keys_df = existing_df.select(join_key).join(
            incoming_df.select(join_key), "_key", "left_semi"
        )
        append(
            incoming_df.select("*", join_key)
            .join(matched_keys_df, "_key", "left_anti")
            .drop("_key")
        )


def overwrite_partitions(
    rows: DataFrame, folder: str, column: str, values: Sequence[str | None]
) -> None:
    """Overwrite the partitions for ``values`` with the materialized ``rows``, leaving other partitions unchanged.

    Listed partitions that receive no rows are emptied.
    """
    target = Folder(rows.sparkSession, folder)
    observed_df, metrics = observe_metrics(
        rows,
        filled=collect_set(coalesce(col(column).cast("string"), lit(_NULL_PARTITION))),
    )
    observed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        folder, "overwrite", column
    )
    for value in {value or _NULL_PARTITION for value in values} - set(
        metrics.get["filled"]
    ):
        if target.exists(name := f"{column}={value}"):
            rows.drop(column).limit(0).write.parquet(
                f"{target.uri}/{name}", "overwrite"
            )
