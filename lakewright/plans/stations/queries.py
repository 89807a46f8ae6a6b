"""Station queries over a directory of raw tables. All writes go to scratch directories."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakewright.functions.dates import in_period
from lakewright.plans.stations import feed, history, monitoring, service
from lakewright.sources.tables import read_table, table_path
from lakewright.sources.web import recorded_transport
from lakewright.workspace import materialize, scratch_folder, scratch_schema


def _read_responses(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    return read_table(spark, data_dir, "station_responses").filter(
        in_period(col("polled_at"), start, end)
    )


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.deduplicate_reports(
        feed.get_timestamped_records(_read_responses(spark, data_dir))
    )


def station_feed_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each poll against the recorded responses, with one retry, and return its outcome."""
    recordings = _read_responses(spark, data_dir)
    transport = recorded_transport(recordings, feed.POLL_KEYS)
    retry_policy = replace(feed.SINGLE_RETRY_POLICY, wait_seconds=0)
    return feed.poll_feeds(
        recordings, scratch_folder(spark, "polls"), transport, retry_policy
    )


def station_status_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, flatten and append all snapshots, then return the date-partitioned history."""
    return history.load_snapshots(
        spark,
        table_path(data_dir, "station_responses"),
        scratch_folder(spark, "history"),
    )


def station_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's envelope status and its counts of kept, dropped and rejected records."""
    return monitoring.audit_responses(_read_responses(spark, data_dir))


def station_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and the share of valid, fresh records per feed and day."""
    return monitoring.compute_feed_health(_read_responses(spark, data_dir))


def station_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropped or rejected station record with the field that failed validation."""
    return history.quarantine_records(
        _read_responses(spark, data_dir), scratch_folder(spark, "quarantine")
    )


def station_feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the feeds each day."""
    return monitoring.profile_fields(_read_responses(spark, data_dir))


def station_history_publish(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-01"
) -> DataFrame:
    """Publish the history in two batches split at ``cutoff``, replay the second, and return partition stats."""
    folder = scratch_folder(spark, "history")
    table = f"{scratch_schema('stations')}.history"
    for start, end in ((None, cutoff), (cutoff, None), (cutoff, None)):
        history.append_responses(_read_responses(spark, data_dir, start, end), folder)
        history.publish_history(spark, folder, table)
    return history.get_partition_stats(spark, table)


def station_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the history to one row per report and one file per date."""
    history_df = history.to_history_rows(
        feed.get_valid_records(feed.validate_records(_read_responses(spark, data_dir)))
    )
    return history.compact_history(
        materialize(history_df, "history"), scratch_folder(spark, "compacted")
    )


def station_history_backfill(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-03-01",
    first_date: date = date(2024, 2, 29),
    last_date: date = date(2024, 3, 1),
    time_zone: str = "UTC-06:00",
) -> DataFrame:
    """Load the polls before ``cutoff``, then backfill ``first_date`` through ``last_date`` from all polls."""
    folder = scratch_folder(spark, "history")
    history.append_responses(
        _read_responses(spark, data_dir, end=cutoff), folder, time_zone
    )
    history.backfill(
        _read_responses(spark, data_dir), folder, first_date, last_date, time_zone
    )
    return history.read_history(spark, folder)


def station_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time observed, closed, empty and full, and the mean available bikes, per station and day."""
    return service.compute_daily_service(_read_reports(spark, data_dir))


def station_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval in which a station was closed, had no bikes or had no free docks."""
    return service.find_outage_episodes(_read_reports(spark, data_dir))


def station_bike_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bikes taken and returned per station and day."""
    return service.compute_bike_flows(_read_reports(spark, data_dir))


def station_network_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a network-wide snapshot at the start of each hour."""
    return service.compute_hourly_network_state(_read_reports(spark, data_dir))


def station_usage_clusters(
    spark: SparkSession, data_dir: str, k: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster stations by their intraday fill profile."""
    return service.cluster_stations_by_usage(_read_reports(spark, data_dir), k, seed)
