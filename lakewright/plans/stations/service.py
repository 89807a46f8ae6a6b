"""Service metrics computed from deduplicated station reports.

A station reports at most once a second, so the daily window partitions used here contain at most
86,400 rows regardless of polling frequency.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    sequence,
    when,
)

from lakewright.functions.cleaning import first_matching_label
from lakewright.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    seconds_between,
    epoch_seconds_to_utc,
)
from lakewright.operators.clustering import assign_clusters
from lakewright.operators.sequences import runs, with_next
from lakewright.plans.stations.history import REPORT_DATE

# A report expires after this long, leaving the station's state unknown until the next one.
REPORT_TTL_SECONDS = 4 * SECONDS_PER_HOUR

HOURS_PER_PROFILE_BLOCK = 4


def _outage_conditions() -> dict[str, Column]:
    return {
        "closed": ~col("is_renting"),
        "empty": col("bikes_available") <= 0,
        "full": col("docks_available") <= 0,
    }


def _report_day() -> Column:
    return col("reported_at").cast("date")


def _with_next_report(reports: DataFrame) -> DataFrame:
    """Add ``start`` (the report time in epoch seconds) and ``next`` (the station's next report)."""
    reports_with_start = reports.withColumn("start", epoch_seconds(col("reported_at")))
    return with_next(
        reports_with_start,
        "station_id",
        "start",
        _report_day(),
        ["start", "bikes_available"],
    )


def _epoch_day(unix_seconds: Column) -> Column:
    return floor(unix_seconds / SECONDS_PER_DAY)


def compute_daily_service(reports: DataFrame) -> DataFrame:
    """Compute seconds observed, closed, empty and full, and time-weighted mean bikes, per station and day.

    A report is valid until the next report or until its TTL expires. Each station's last report is excluded.
    """
    start = col("start")
    day = col("day")
    seconds = col("seconds")
    end = least("next.start", start + REPORT_TTL_SECONDS)
    daily_intervals = (
        _with_next_report(reports)
        .filter(col("next").isNotNull())
        .withColumn("day", explode(sequence(_epoch_day(start), _epoch_day(end - 1))))
        .withColumn(
            "seconds",
            least(end, (day + 1) * SECONDS_PER_DAY)
            - greatest(start, day * SECONDS_PER_DAY),
        )
    )
    return daily_intervals.groupBy(
        "station_id", date_from_unix_date(day).alias("service_date")
    ).agg(
        F.sum(seconds).alias("seconds_observed"),
        *(
            F.sum(when(condition, seconds).otherwise(0)).alias(f"seconds_{name}")
            for name, condition in _outage_conditions().items()
        ),
        (F.sum(col("bikes_available").cast("double") * seconds) / F.sum(seconds)).alias(
            "mean_bikes"
        ),
    )


def find_outage_episodes(reports: DataFrame) -> DataFrame:
    """Return each interval in which a station was closed, empty or full. Ongoing outages have a null ``ended_at``."""
    state_intervals = runs(
        reports,
        "station_id",
        "reported_at",
        _report_day(),
        first_matching_label(_outage_conditions()),
    )
    return state_intervals.filter(col("state").isNotNull()).select(
        "station_id",
        col("run_start").alias("started_at"),
        col("state").alias("outage_kind"),
        col("run_end").alias("ended_at"),
        seconds_between(col("run_start"), col("run_end")).alias("duration_seconds"),
        col("n_rows").alias("n_reports"),
    )


def compute_bike_flows(reports: DataFrame) -> DataFrame:
    """Count bikes taken and returned per station and day from deltas between consecutive reports within the TTL."""
    bike_delta = col("next.bikes_available") - col("bikes_available")
    report_pairs = _with_next_report(reports).filter(
        col("next.start") - col("start") <= REPORT_TTL_SECONDS
    )
    return report_pairs.groupBy(
        "station_id",
        date_from_unix_date(_epoch_day(col("next.start"))).alias(REPORT_DATE),
    ).agg(
        count("*").alias("n_steps"),
        F.sum(greatest(-bike_delta, lit(0))).alias("bikes_taken"),
        F.sum(greatest(bike_delta, lit(0))).alias("bikes_returned"),
        F.sum(bike_delta).alias("net_change"),
    )


def compute_hourly_network_state(reports: DataFrame) -> DataFrame:
    """Compute a network-wide snapshot at the start of each hour from each station's latest unexpired report.

    Each report is exploded into the few hours at which it is valid, avoiding a cross join of stations and hours.
    """
    first_hour = ceil(col("start") / SECONDS_PER_HOUR)
    last_hour = (
        ceil(least("next.start", col("start") + REPORT_TTL_SECONDS) / SECONDS_PER_HOUR)
        - 1
    )
    hours = when(first_hour <= last_hour, sequence(first_hour, last_hour))
    hourly_totals = (
        _with_next_report(reports)
        .withColumn("as_of", explode(hours))
        .groupBy("as_of")
        .agg(
            count("*").alias("n_stations"),
            *(
                F.sum(name).alias(name)
                for name in ("bikes_available", "docks_available", "total_capacity")
            ),
            count_if("is_renting").alias("n_renting"),
            count_if(_outage_conditions()["empty"]).alias("n_empty"),
        )
    )
    return hourly_totals.withColumn(
        "as_of", epoch_seconds_to_utc(col("as_of") * SECONDS_PER_HOUR)
    )


def compute_fill_profiles(reports: DataFrame) -> DataFrame:
    """Compute each station's mean fill ratio per time-of-day block, imputing empty blocks with its overall mean."""
    fill_ratio = col("bikes_available") / col("total_capacity")
    block = floor(hour("reported_at") / HOURS_PER_PROFILE_BLOCK)
    means = [
        coalesce(avg(when(block == n, fill_ratio)), avg(fill_ratio))
        for n in range(24 // HOURS_PER_PROFILE_BLOCK)
    ]
    return (
        reports.filter(col("total_capacity") > 0)
        .groupBy("station_id")
        .agg(array(*means).alias("fill_profile"))
    )


def cluster_stations_by_usage(
    reports: DataFrame, k: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster stations by their intraday fill profile."""
    return assign_clusters(
        compute_fill_profiles(reports), "station_id", col("fill_profile"), k, seed
    )
