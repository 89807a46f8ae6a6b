"""Station history, stored as Parquet partitioned by report date (``fecha_reporte``)."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.types import StructType

from lakewright.errors import RejectedInputError
from lakewright.operators.dedup import deduplicate_by_max
from lakewright.plans.stations.feed import (
    STATE_COLUMNS,
    get_invalid_records,
    validate_records,
    get_valid_records,
    read_snapshots,
)
from lakewright.sources.catalog import declare_table, quoted
from lakewright.sources.files import Folder
from lakewright.sources.sinks import (
    append_parquet,
    repartition_by_date,
    read_parquet,
    replace_parquet,
    overwrite_partitions,
)
from lakewright.workspace import (
    materialize_with_count,
    materialized,
    observe_metrics,
    run_concurrently,
)

REPORT_DATE = "fecha_reporte"
HISTORY_SCHEMA = (
    "station_id bigint, bikes_available bigint, docks_available bigint, total_capacity bigint, "
    f"is_renting boolean, is_returning boolean, last_reported_at string, {REPORT_DATE} date"
)


class LoadCounts(NamedTuple):
    kept: int
    dropped: int
    rejected: int


def to_history_rows(records: DataFrame, *extras: str) -> DataFrame:
    """Project valid records to the history schema, which stores timestamps as ``yyyy-MM-dd HH:mm:ss`` strings."""
    return records.select(
        *extras,
        "station_id",
        *STATE_COLUMNS,
        col("reported_at").cast("string").alias("last_reported_at"),
        col("reported_at").cast("date").alias(REPORT_DATE),
    )


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return read_parquet(spark, history_path, HISTORY_SCHEMA)


def quarantine_folder(history_path: str) -> str:
    """Return the quarantine directory for invalid records, a sibling of the history directory."""
    return f"{history_path.rstrip('/')}_quarantine"


def _rejected_input_error(n_rejected: int, quarantine_path: str) -> RejectedInputError:
    return RejectedInputError(
        f"{n_rejected} station records have unusable values; they are in {quarantine_path}"
    )


def quarantine_records(
    responses: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Quarantine dropped and rejected records. In strict mode, raise after writing if any were rejected."""
    invalid_df, observation = observe_metrics(
        get_invalid_records(validate_records(responses)),
        n=count_if(col("verdict") == "rejected"),
    )
    quarantined_df = replace_parquet(invalid_df, quarantine_path)
    if strict and observation.get["n"]:
        raise _rejected_input_error(observation.get["n"], quarantine_path)
    return quarantined_df


def append_responses(
    responses: DataFrame,
    history_path: str,
    timezone: str = "UTC",
    strict: bool = False,
    run_id: str | None = None,
    extras: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> LoadCounts:
    """Append valid records from feed responses to the history, writing one new file per report date.

    Invalid records are quarantined. In strict mode, any rejected record then fails the run and leaves
    the history unchanged. Appends do not deduplicate. A failed run appends no rows, and passing a
    ``run_id`` makes retries idempotent when a run's outcome is unknown. ``extras`` lists additional response
    columns to store. Large partitions are split across files and tasks only if ``rows_per_file`` is set.
    """
    verdict_counts = {
        name: count_if(col("verdict") == name) for name in LoadCounts._fields
    }
    observed_df, observation = observe_metrics(
        validate_records(responses, timezone).drop("url", "envelope"), **verdict_counts
    )
    with materialized(observed_df) as validated_df:
        counts = LoadCounts(**observation.get)
        if counts.dropped or counts.rejected:
            append_parquet(
                get_invalid_records(validated_df).hint("rebalance"),
                quarantine_folder(history_path),
                run_id=run_id,
            )
        if strict and counts.rejected:
            raise _rejected_input_error(
                counts.rejected, quarantine_folder(history_path)
            )
        if counts.kept:
            history_df = to_history_rows(get_valid_records(validated_df), *extras)
            history_df = repartition_by_date(
                history_df, REPORT_DATE, counts.kept, rows_per_file
            )
            append_parquet(history_df, history_path, [REPORT_DATE], run_id)
    return counts


def load_snapshots(
    spark: SparkSession,
    snapshots_path: str,
    history_path: str,
    timezone: str = "UTC",
    strict: bool = False,
    run_id: str | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Append all snapshots in ``snapshots_path`` to the history, then read back and return the history."""
    append_responses(
        read_snapshots(spark, snapshots_path),
        history_path,
        timezone,
        strict,
        run_id,
        rows_per_file=rows_per_file,
    )
    return read_history(spark, history_path)


def publish_history(spark: SparkSession, history_path: str, table: str) -> None:
    """Register the history as a SQL table if needed and refresh its date partitions."""
    declare_table(
        spark, table, StructType.fromDDL(HISTORY_SCHEMA), history_path, REPORT_DATE
    )


def get_partition_stats(spark: SparkSession, table: str) -> DataFrame:
    """Count rows, stations and files per partition of a published history, to help decide when to compact."""
    df = spark.sql(
        f"SELECT {REPORT_DATE}, station_id, _metadata.file_name AS file FROM {quoted(table)}"
    )
    return (
        df.groupBy(REPORT_DATE, "station_id", "file")
        .count()
        .groupBy(REPORT_DATE)
        .agg(
            F.sum("count").alias("n_rows"),
            count_distinct("station_id").alias("n_stations"),
            count_distinct("file").alias("n_files"),
        )
    )


def backfill(
    responses: DataFrame,
    history_path: str,
    start_date: date,
    end_date: date,
    timezone: str = "UTC",
    rows_per_file: int | None = None,
) -> None:
    """Rebuild only the partitions from ``start_date`` to ``end_date`` (inclusive, in ``timezone``) from responses."""
    backfill_df = to_history_rows(
        get_valid_records(validate_records(responses, timezone))
    ).filter(col(REPORT_DATE).between(start_date, end_date))
    staged_df, n_rows = materialize_with_count(backfill_df, "backfill")
    dates = [
        str(start_date + timedelta(offset))
        for offset in range((end_date - start_date).days + 1)
    ]
    overwrite_partitions(
        repartition_by_date(staged_df, REPORT_DATE, n_rows, rows_per_file),
        history_path,
        REPORT_DATE,
        dates,
    )


def deduplicate_reports(records: DataFrame) -> DataFrame:
    """Deduplicate by station and report timestamp, counting occurrences across polls in ``n_copies``.

    Conflicting duplicates resolve to the maximum state, so the result does not depend on row order.
    """
    reports = records.select("station_id", "reported_at", *STATE_COLUMNS)
    return deduplicate_by_max(
        reports,
        ["station_id", "reported_at"],
        STATE_COLUMNS,
        count("*").alias("n_copies"),
    )


def compact_history(
    history_df: DataFrame, output_path: str, rows_per_file: int | None = None
) -> DataFrame:
    """Write deduplicated reports to ``output_path/reports``, one file per date by default, and return them.

    Rows without a timestamp go to ``output_path/undated``. The source history is never modified, so an
    interrupted run loses no data.
    """
    spark = history_df.sparkSession
    is_undated = col(REPORT_DATE).isNull()
    output_uri = Folder(spark, output_path).qualified()
    if any(
        Folder(spark, file).qualified().startswith(f"{output_uri}/")
        for file in history_df.inputFiles()[:1]
    ):
        raise ValueError(
            f"compact the history to a folder that does not hold it, not to {output_path}"
        )

    def write_reports() -> DataFrame:
        dated_df = history_df.filter(~is_undated).withColumn(
            "reported_at", col("last_reported_at").cast("timestamp_ntz")
        )
        reports, n_rows = materialize_with_count(
            deduplicate_reports(dated_df), "reports"
        )
        report_date = col("reported_at").cast("date").alias(REPORT_DATE)
        output_df = reports.select(
            "station_id", "reported_at", *STATE_COLUMNS, report_date, "n_copies"
        )
        output_df = repartition_by_date(output_df, REPORT_DATE, n_rows, rows_per_file)
        return replace_parquet(output_df, f"{output_path}/reports", [REPORT_DATE])

    return run_concurrently(
        spark,
        write_reports,
        lambda: replace_parquet(
            history_df.filter(is_undated), f"{output_path}/undated"
        ),
    )[0]
