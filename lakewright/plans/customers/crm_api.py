"""Extract changed customers from the CRM's HTTP API.

``GET <base>/customers?changed_from=<second>&changed_before=<second>&page=<n>`` is expected to return
``{"n_pages": ..., "customers": [...]}``, where each customer follows the CRM event schema.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    from_json,
    get_json_object,
    inline,
    least,
    lit,
    sequence,
)
from pyspark.sql.types import ArrayType, StructType

from lakewright.sources.tables import SCHEMAS
from lakewright.sources.web import RetryPolicy, Transport, fetch_with_retries

# The CRM API is rate limited, so retry with exponential backoff: 1, 2, 4, 8 and 16 seconds.
BACKOFF_RETRY_POLICY = RetryPolicy(retries=5, wait_seconds=1.0, backoff=2.0)


def build_time_windows(
    spark: SparkSession, start: datetime, end: datetime, window_size: timedelta
) -> DataFrame:
    """Split a UTC time range into contiguous windows with bounds in epoch seconds."""
    start_epoch, end_epoch = (
        int(bound.replace(tzinfo=UTC).timestamp()) for bound in (start, end)
    )
    step = int(window_size.total_seconds())
    return spark.range(start_epoch, end_epoch, step).select(
        col("id").alias("changed_from"),
        least(col("id") + step, lit(end_epoch)).alias("changed_before"),
    )


def build_page_url(base_url: str, page: Column) -> Column:
    template = "%s/customers?changed_from=%d&changed_before=%d&page=%d"
    return format_string(
        template, lit(base_url), "changed_from", "changed_before", page
    )


def extract_changes(
    windows: DataFrame,
    base_url: str,
    cache_dir: str,
    transport: Transport,
    policy: RetryPolicy = BACKOFF_RETRY_POLICY,
) -> DataFrame:
    """Fetch the customers that changed in completed time ``windows`` and return them as CRM events.

    The first page of every window is fetched in parallel, followed by the remaining pages given by
    ``n_pages``. Raises ``ConnectionError`` if any page cannot be fetched. Responses are cached in
    ``cache_dir``, so a rerun requests only the missing pages.
    """
    first_requests = windows.withColumn("url", build_page_url(base_url, lit(1)))
    first_pages = fetch_with_retries(
        first_requests, f"{cache_dir}/first", transport, policy
    )

    n_pages = get_json_object("body", "$.n_pages").try_cast("int")
    remaining_requests = (
        first_pages.filter(n_pages > 1)
        .withColumn("page", explode(sequence(lit(2), n_pages)))
        .select(*windows.columns, build_page_url(base_url, col("page")).alias("url"))
    )
    pages = first_pages.unionByName(
        fetch_with_retries(
            remaining_requests, f"{cache_dir}/further", transport, policy
        )
    )

    page_schema = StructType().add(
        "customers", ArrayType(StructType.fromDDL(SCHEMAS["crm_events"]))
    )
    customers = from_json("body", page_schema, {"mode": "FAILFAST"})["customers"]
    if n_missing := pages.filter(col("outcome") != "ok").count():
        raise ConnectionError(
            f"{n_missing} pages could not be fetched; their last answers are in {cache_dir}"
        )
    return pages.select(inline(customers)).distinct()
