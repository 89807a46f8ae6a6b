"""Extract CRM events from landed responses of the CRM's cursor-paginated API, and audit each pull.

A pull starts at a URL without a cursor. A valid response is ``{"items": [...], "next_cursor": ...}``, and the next page
is the pull's URL plus ``&cursor=`` and that token; the last page has a null or empty cursor. The first valid response
for each URL is used. Pages not reachable through a cursor chain belong to no pull and produce no events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    lit,
    nullif,
    posexplode,
    schema_of_variant,
    size,
    substring_index,
    try_variant_get,
    when,
)

from lakewright.functions.cleaning import first_matching_label
from lakewright.functions.dates import parse_timestamp
from lakewright.operators.dedup import top_n_per_group
from lakewright.operators.graphs import traverse_chains
from lakewright.operators.projection import compute_once
from lakewright.plans.customers.crm import PROFILE_COLUMNS
from lakewright.sources.documents import parse_documents
from lakewright.workspace import materialize

_CURSOR = "&cursor="
_PAGE_SCHEMA = "struct<items: array<variant>, next_cursor: string>"


def _pull_base_url() -> Column:
    return substring_index("url", _CURSOR, 1)


def get_reachable_pages(responses: DataFrame) -> DataFrame:
    """Return each ``url`` reachable in a pull, with its ``items``, ``received_at`` and ``next_url`` where available."""
    parsed = parse_documents(
        responses.filter(col("http_status") < 400), col("body"), _PAGE_SCHEMA
    )
    next_url = concat(
        _pull_base_url(), lit(_CURSOR), nullif("document.next_cursor", lit(""))
    ).alias("next_url")
    valid = parsed.select(
        "url", "response_id", "received_at", "document.items", next_url
    ).na.drop(subset="items")
    pages = materialize(top_n_per_group(valid, ["url"], ["response_id"], 1), "pages")
    edges = pages.select("url", "next_url").na.drop().toDF("node", "neighbour")
    reachable = traverse_chains(
        edges,
        responses.filter(_pull_base_url() == col("url")).select(
            col("url").alias("node")
        ),
    )
    return reachable.toDF("url").join(pages, "url", "left")


def _extract_field(item: Column, name: str, data_type: str = "string") -> Column:
    """Extract a field from a variant item, returning null if it is missing or not of ``data_type``."""
    value = try_variant_get(item, f"$.{name}", "variant")
    return when(schema_of_variant(value) == data_type.upper(), value.cast(data_type))


def _is_event(item: Column) -> Column:
    return (
        _extract_field(item, "event_id", "bigint").isNotNull()
        & _extract_field(item, "crm_id").isNotNull()
    )


def extract_page_events(pages: DataFrame) -> DataFrame:
    """Convert items with an integer ``event_id`` and a ``crm_id`` to CRM events, keeping the first per ``event_id``."""
    item = col("item")
    fields = {
        "event_id": _extract_field(item, "event_id", "bigint"),
        "received_at": col("received_at"),
        "crm_id": _extract_field(item, "crm_id"),
        "updated_at": parse_timestamp(
            _extract_field(item, "updated_at"), "yyyy-MM-dd'T'HH:mm:ssXXX"
        ),
        "is_deleted": _extract_field(item, "is_deleted", "boolean"),
        **{
            name: _extract_field(item, name)
            for name in (*PROFILE_COLUMNS, "social_id", "notes")
        },
    }
    items = pages.select(
        "response_id", "received_at", posexplode("items").alias("ordinal", "item")
    )
    events = compute_once(items.filter(_is_event(item)), **fields).drop("item")
    return top_n_per_group(events, ["event_id"], ["response_id", "ordinal"], 1).select(
        *fields
    )


def audit_pulls(pages: DataFrame) -> DataFrame:
    """Classify each pull as ``complete``, ``broken`` (a page has no valid response) or ``looping``."""
    is_missing = col("items").isNull()
    outcomes = {
        "broken": bool_or(is_missing),
        "complete": bool_or(col("next_url").isNull()),
    }

    def count_items(items: Column) -> Column:
        return F.sum(when(is_missing, 0).otherwise(size(items)))

    return pages.groupBy(_pull_base_url().alias("pull_url")).agg(
        first_matching_label(outcomes).otherwise("looping").alias("outcome"),
        count("items").alias("n_pages"),
        count_items(col("items")).alias("n_items"),
        count_items(F.filter("items", lambda item: ~_is_event(item))).alias(
            "n_unusable"
        ),
        F.max(when(is_missing, col("url"))).alias("missing_url"),
    )
