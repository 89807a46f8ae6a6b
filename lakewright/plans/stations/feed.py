"""Poll, validate and flatten station-feed snapshots of the form ``{"data": {"stations": [record, ...]}}``.

Validation is stateless and handles each snapshot independently, so batch and streaming jobs share it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode_outer,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType, VariantType

from lakewright.functions.cleaning import first_matching_label, is_true
from lakewright.functions.dates import SECONDS_PER_HOUR, from_epoch_seconds
from lakewright.functions.json_values import json_type, to_boolean, to_integer
from lakewright.operators.projection import compute_once
from lakewright.operators.skew import repartition_small_input
from lakewright.sources.documents import (
    to_json_lossless,
    parse_documents,
    parse_json_lossless,
)
from lakewright.sources.landing import body_bytes, is_archive, read_objects
from lakewright.sources.tables import SCHEMAS
from lakewright.sources.web import RetryPolicy, Transport, fetch_with_retries

POLL_KEYS = ("url", "polled_at")

# Time out after 30 seconds and retry once, three minutes after a failure.
SINGLE_RETRY_POLICY = RetryPolicy(timeout_seconds=30.0, retries=1, wait_seconds=180.0)

# Keep records as variants until validation because value types differ between feeds.
ENVELOPE_SCHEMA = "struct<data: struct<stations: array<variant>>>"

# Station record fields: required keys, optional counts that default to 0, and boolean flags.
REQUIRED_KEYS = (
    "station_id",
    "num_bikes_available",
    "num_docks_available",
    "last_reported",
)
OPTIONAL_COUNTS = ("num_bikes_disabled", "num_docks_disabled")
FLAGS = ("is_renting", "is_returning")

STATE_COLUMNS = ("bikes_available", "docks_available", "total_capacity", *FLAGS)

# Maximum age at poll time for a record to count as fresh.
MAX_REPORT_AGE_SECONDS = 2 * SECONDS_PER_HOUR

# Four counts below this limit can be summed without overflowing a 64-bit integer.
_INTEGER_LIMIT = 10**18

_NUMERIC_KEYS = (*REQUIRED_KEYS, *OPTIONAL_COUNTS)
_RESPONSE_KEYS = ("response_id", "url", "polled_at")


def poll_feeds(
    polls: DataFrame,
    snapshots_path: str,
    transport: Transport,
    policy: RetryPolicy = SINGLE_RETRY_POLICY,
) -> DataFrame:
    """Fetch each ``url`` per ``polled_at``, land the responses in ``snapshots_path`` and return each poll's outcome.

    A failed poll does not stop the others, and polls that have already landed are skipped.
    """
    responses = fetch_with_retries(
        polls.select(*POLL_KEYS).distinct(), snapshots_path, transport, policy
    )
    return responses.withColumn("body_bytes", body_bytes()).drop("body")


def objects_to_responses(objects: DataFrame) -> DataFrame:
    """Convert each landed JSON snapshot to a response row, using the hash of its object key as ``response_id``."""
    return objects.select(
        xxhash64("object_key").alias("response_id"),
        col("object_key").alias("url"),
        col("landed_at").alias("polled_at"),
        lit(200).alias("http_status"),
        "body",
    )


def read_snapshots(spark: SparkSession, snapshots_path: str) -> DataFrame:
    """Read feed responses from a Parquet table if the path ends in ``.parquet``, otherwise from JSON files."""
    if is_archive(snapshots_path):
        return spark.read.schema(SCHEMAS["station_responses"]).parquet(snapshots_path)
    return objects_to_responses(read_objects(spark, snapshots_path))


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Parse each response into an ``envelope`` status and, when that is ``ok``, a ``stations`` array.

    For the rare body with a number that may not fit a double, ``verbatim`` holds a lossless copy for quarantine.
    """
    is_success = is_true(col("http_status") < 400)
    stations = col("document.data.stations")
    parsed_df = parse_documents(
        repartition_small_input(responses, "response_id"),
        when(is_success, col("body")),
        ENVELOPE_SCHEMA,
    )
    error_conditions = {
        "failed": ~is_success,
        "bad_json": ~col("is_json"),
        "no_stations": stations.isNull(),
    }
    lossless_body = parse_json_lossless(
        when(col("body").rlike("[eE][-+]?[0-9]{3}"), col("body"))
    )
    verbatim = try_variant_get(
        lossless_body, "$.data.stations", "array<variant>"
    ).alias("verbatim")
    return parsed_df.select(
        *_RESPONSE_KEYS,
        first_matching_label(error_conditions).otherwise("ok").alias("envelope"),
        stations,
        verbatim,
    )


def _text(key: str) -> Column:
    """Return a record field's JSON text, which is null only if the key is absent."""
    return col(f"{key}_json")


def _explode_records(envelopes: DataFrame) -> DataFrame:
    """Explode ``stations`` into rows, extracting each known field's JSON text and each numeric field's integer value."""
    keys = (*_NUMERIC_KEYS, *FLAGS)
    exploded_df = envelopes.select(
        "*", posexplode_outer("stations").alias("ordinal", "record")
    ).drop("stations")
    record_schema = StructType([StructField(key, VariantType()) for key in keys])
    fields_df = compute_once(exploded_df, members=col("record").try_cast(record_schema))
    json_df = compute_once(
        fields_df, **{f"{key}_json": to_json(f"members.{key}") for key in keys}
    )
    return compute_once(
        json_df, **{key: to_integer(_text(key)) for key in _NUMERIC_KEYS}
    )


def _is_invalid(key: str) -> Column:
    if key == "last_reported":
        return json_type(schema_of_variant(f"members.{key}")) != "number"
    return _text(key).isNotNull() & ~is_true(
        col(key).between(1 - _INTEGER_LIMIT, _INTEGER_LIMIT - 1)
    )


def validate_records(responses: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return one row per station record, with typed values and a ``verdict`` of kept, dropped or rejected.

    Non-objects and records missing a required key are dropped, as feeds are known to send incomplete records.
    Records with an invalid value, including an explicit null, are rejected. ``reason`` and ``field_name`` give
    the cause. A response with no records yields one row with a null verdict, so every response is accounted for.
    """
    checked_df = compute_once(
        _explode_records(parse_envelopes(responses)),
        missing=first_matching_label(
            {key: _text(key).isNull() for key in REQUIRED_KEYS}
        ),
        unusable=first_matching_label({key: _is_invalid(key) for key in _NUMERIC_KEYS}),
        reported_at=from_epoch_seconds(col("last_reported"), timezone),
    )
    is_object, has_missing_key, has_bad_value = (
        col(name).isNotNull() for name in ("members", "missing", "unusable")
    )
    verdict = first_matching_label(
        {"dropped": has_missing_key, "rejected": has_bad_value}
    ).otherwise("kept")
    bikes = col("num_bikes_available")
    docks = col("num_docks_available")
    capacity = sum(
        (coalesce(key, lit(0)) for key in OPTIONAL_COUNTS), start=bikes + docks
    )
    record_json = coalesce(
        to_json_lossless(get("verbatim", "ordinal")), to_json("record")
    )
    return checked_df.select(
        *_RESPONSE_KEYS,
        "envelope",
        "ordinal",
        when(col("ordinal").isNotNull(), verdict).alias("verdict"),
        first_matching_label(
            {
                "not_object": ~is_object,
                "missing_key": has_missing_key,
                "bad_value": has_bad_value,
            }
        ).alias("reason"),
        when(is_object, coalesce("missing", "unusable")).alias("field_name"),
        when(has_missing_key | has_bad_value, record_json).alias("record_json"),
        "station_id",
        "reported_at",
        bikes.alias("bikes_available"),
        docks.alias("docks_available"),
        when(~has_bad_value, capacity).alias("total_capacity"),
        *(to_boolean(_text(flag)).alias(flag) for flag in FLAGS),
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return records that passed validation. ``reported_at`` is null for timestamps outside the years 1 to 9999."""
    valid_df = validated_df.filter(col("verdict") == "kept")
    return valid_df.select(
        "response_id", "polled_at", "station_id", "reported_at", *STATE_COLUMNS
    )


def is_fresh() -> Column:
    """Return whether a record was neither stale nor future-dated at poll time."""
    polled_at = col("polled_at")
    return is_true(
        col("reported_at").between(
            polled_at - expr(f"INTERVAL {MAX_REPORT_AGE_SECONDS} SECONDS"), polled_at
        )
    )


def get_timestamped_records(responses: DataFrame) -> DataFrame:
    """Return valid feed records with a non-null report timestamp, in UTC."""
    return get_valid_records(validate_records(responses)).filter(
        col("reported_at").isNotNull()
    )


def get_invalid_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("verdict") != "kept").select(
        "response_id", "ordinal", "verdict", "reason", "field_name", "record_json"
    )
