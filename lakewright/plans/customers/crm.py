"""F1, the CRM. Each event is a full snapshot of a customer record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from lakewright.functions.cleaning import is_true
from lakewright.functions.dates import SECONDS_PER_HOUR, normalize_date, time_bucket
from lakewright.operators.dedup import drop_deleted, deduplicate_by_max
from lakewright.operators.sequences import runs

# Versions are ordered by these columns, not by arrival time. A null timestamp sorts as the oldest.
VERSION_ORDER = ("updated_at", "event_id")

CONTACT_COLUMNS = ("full_name", "email", "phone", "address")
PROFILE_COLUMNS = (*CONTACT_COLUMNS, "city", "birth_date", "gender", "segment")


def get_latest_versions(
    events: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the given ``columns`` from the latest version of each record, including deleted records."""
    versions = events.select("crm_id", *VERSION_ORDER, "is_deleted", *columns)
    return deduplicate_by_max(versions, ["crm_id"], VERSION_ORDER, *extra_aggs)


def birth_date() -> Column:
    return normalize_date(col("birth_date")).cast("date")


def get_current_customers(events: DataFrame) -> DataFrame:
    """Build the silver CRM table: the latest version of each active record, with ``birth_date`` cast to a date."""
    active = drop_deleted(
        get_latest_versions(
            events, PROFILE_COLUMNS, F.min("updated_at").alias("created_at")
        )
    )
    return active.select(
        "crm_id", "created_at", "updated_at", *PROFILE_COLUMNS
    ).withColumn("birth_date", birth_date())


def get_segment_states(events: DataFrame) -> DataFrame:
    """Return each record's ``state`` as of each ``updated_at``: its segment and city, or null if deleted."""
    state = when(~is_true(col("is_deleted")), struct("segment", "city"))
    timestamped_events = events.filter(col("updated_at").isNotNull())
    return timestamped_events.groupBy("crm_id", "updated_at").agg(
        max_by(state, "event_id").alias("state")
    )


def segment_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension of each customer's segment and city, with validity intervals."""
    hour_bucket = time_bucket(col("updated_at"), SECONDS_PER_HOUR)
    periods = runs(
        get_segment_states(events), "crm_id", "updated_at", hour_bucket, col("state")
    )
    return periods.filter(col("state").isNotNull()).select(
        "crm_id",
        col("run_start").alias("valid_from"),
        col("run_end").alias("valid_to"),
        "state.*",
        col("run_end").isNull().alias("is_current"),
    )
