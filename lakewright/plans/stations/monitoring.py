"""Data quality monitoring for the station feeds: response audits, feed health and field profiling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    try_divide,
    when,
)

from lakewright.functions.json_values import json_type
from lakewright.operators.projection import compute_once
from lakewright.plans.stations.feed import is_fresh, validate_records, parse_envelopes


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's envelope status and its record counts by validation result."""
    verdict = col("verdict")
    return (
        validate_records(responses)
        .groupBy("response_id", "envelope")
        .agg(
            count(verdict).alias("n_records"),
            *(
                count_if(verdict == name).alias(f"n_{name}")
                for name in ("kept", "dropped", "rejected")
            ),
            count_if((verdict == "kept") & col("reported_at").isNull()).alias(
                "n_undated"
            ),
        )
    )


def compute_feed_health(responses: DataFrame) -> DataFrame:
    """Compute failed and unusable response counts and record quality metrics per feed and day."""
    envelope = col("envelope")
    is_valid = col("verdict") == "kept"
    is_first_in_response = coalesce("ordinal", lit(0)) == 0
    return (
        validate_records(responses)
        .groupBy("url", col("polled_at").cast("date").alias("polled_on"))
        .agg(
            count_if(is_first_in_response).alias("n_requests"),
            count_if(envelope == "failed").alias("n_failed"),
            count_if(envelope.isin("bad_json", "no_stations")).alias("n_unusable"),
            count("verdict").alias("n_records"),
            count_if(~is_valid).alias("n_faulty"),
            try_divide(count_if(is_valid & is_fresh()), count("verdict")).alias(
                "live_share"
            ),
        )
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count feed records per day, field name and JSON type.

    Each record also emits a null sentinel entry, whose count is the daily record total. This way the
    bodies are parsed only once, and the window runs over aggregated counts instead of raw records.
    """
    records = parse_envelopes(responses).select(
        col("polled_at").cast("date").alias("polled_on"),
        explode("stations").alias("record"),
    )
    entries = array_append(
        map_entries(col("record").try_cast("map<string, variant>")), lit(None)
    )
    fields = records.select("polled_on", inline(entries))
    counts = (
        compute_once(fields, sql_type=schema_of_variant("value"))
        .groupBy(
            "polled_on",
            col("key").alias("field_name"),
            json_type(col("sql_type")).alias("json_type"),
        )
        .agg(count("*").alias("n_records"))
    )
    n_objects = F.max(when(col("field_name").isNull(), col("n_records"))).over(
        Window.partitionBy("polled_on")
    )
    return counts.withColumn("rate", col("n_records") / n_objects).filter(
        col("field_name").isNotNull()
    )
