"""Deterministic entity resolution that assigns one ID per customer across the three source systems.

Records are linked when they share an email, a phone, or both name and address, and linking is
transitive. The ``customer_unified_id`` is the minimum record key in each connected component.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    get,
    levenshtein,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from lakewright.functions.text import source_key
from lakewright.operators.components import EDGES_PER_TASK, merge_overlapping
from lakewright.operators.dedup import collect_small_groups
from lakewright.operators.skew import lookup
from lakewright.plans.customers.contacts import CONTACT_KEYS
from lakewright.plans.customers.crm import birth_date, get_latest_versions
from lakewright.sources.sinks import replace_parquet
from lakewright.workspace import materialize, observe_metrics, run_concurrently

log = logging.getLogger(__name__)

UNIFIED_ID = "customer_unified_id"

# Match rules, strongest first. Each match value is tagged with its rule's index in this tuple.
MATCH_RULES = ("email", "phone", "name_address")

# Values shared by more records than this are placeholders (e.g. a store's phone number) and are excluded from matching.
MAX_RECORDS_PER_MATCH_VALUE = 20

# Golden record columns that are only available in the CRM.
CRM_ATTRIBUTES = ("segment", "city")
# Customer attributes exposed in the gold layer.
DIMENSION_ATTRIBUTES = (*CRM_ATTRIBUTES, "birth_date", "gender")


class Resolution(NamedTuple):
    crosswalk: DataFrame
    placeholders: DataFrame


def rule_name(rule_index: Column) -> Column:
    return get(lit(list(MATCH_RULES)), rule_index)


def extract_match_values(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each record into up to three rows, one per match ``rule`` with a non-null ``value``."""
    match_values = array(
        "email_key", "phone_key", concat("name_key", lit("|"), "address_key")
    )
    exploded = records.select(
        "record_key", *extra_columns, posexplode(match_values).alias("rule", "value")
    )
    return exploded.filter(col("value").isNotNull())


def build_match_groups(match_values: DataFrame) -> DataFrame:
    """Collect the record keys sharing each match value into ``members``, excluding singletons and placeholders."""
    return collect_small_groups(
        match_values, ["value", "rule"], "record_key", MAX_RECORDS_PER_MATCH_VALUE
    ).filter(size("members") > 1)


def placeholders(records: DataFrame) -> DataFrame:
    """Return the match values that exceed ``MAX_RECORDS_PER_MATCH_VALUE``, with their record counts."""
    value_counts = (
        extract_match_values(records)
        .groupBy("rule", "value")
        .agg(count("*").alias("n_records"))
    )
    return value_counts.filter(
        col("n_records") > MAX_RECORDS_PER_MATCH_VALUE
    ).withColumn("rule", rule_name(col("rule")))


def assign_unified_ids(
    records: DataFrame,
    match_groups: DataFrame | None = None,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Merge overlapping ``match_groups`` and return a materialized crosswalk from ``record_key`` to unified ID."""
    if match_groups is None:
        match_groups = build_match_groups(extract_match_values(records))
    components = merge_overlapping(
        records.select(col("record_key").alias("node")), match_groups, links_per_task
    )
    return materialize(components.toDF("record_key", UNIFIED_ID), "crosswalk")


def with_group_sizes(crosswalk: DataFrame) -> DataFrame:
    """Add each record's ``source`` and its customer's record count, ``n_records``, to a crosswalk."""
    group_sizes = crosswalk.groupBy(UNIFIED_ID).agg(count("*").alias("n_records"))
    return lookup(crosswalk, group_sizes, [UNIFIED_ID], "inner").select(
        "record_key",
        substring_index("record_key", ":", 1).alias("source"),
        UNIFIED_ID,
        "n_records",
    )


def resolve_customers(
    records: DataFrame, output_dir: str, links_per_task: int = EDGES_PER_TASK
) -> Resolution:
    """Write ``output_dir/crosswalk``, along with ``output_dir/placeholders`` for data stewards to review."""
    records = materialize(records, "records")
    placeholder_values, observation = observe_metrics(
        placeholders(records), n_values=count("*")
    )
    resolution = Resolution(
        *run_concurrently(
            records.sparkSession,
            lambda: replace_parquet(
                with_group_sizes(assign_unified_ids(records, None, links_per_task)),
                f"{output_dir}/crosswalk",
            ),
            lambda: replace_parquet(placeholder_values, f"{output_dir}/placeholders"),
        )
    )
    log.info(
        "%d placeholder values linked nothing; they are in %s/placeholders",
        observation.get["n_values"],
        output_dir,
    )
    return resolution


def _first_non_null(name: str) -> Column:
    """Aggregate a column to its first non-null value in ``record_key`` order, which prioritizes CRM records."""
    return min_by(name, when(col(name).isNotNull(), col("record_key"))).alias(name)


def merge_attributes(records: DataFrame) -> DataFrame:
    """Return one row per unified ID, taking the first non-null value of each dimension attribute independently."""
    typed_records = records.withColumn("birth_date", birth_date())
    return typed_records.groupBy(UNIFIED_ID).agg(
        *map(_first_non_null, DIMENSION_ATTRIBUTES)
    )


def get_customer_attributes(events: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return each customer's segment, city, birth date and gender from CRM events."""
    record_key = source_key(lit("f1"), col("crm_id"))
    profiles = get_latest_versions(events, DIMENSION_ATTRIBUTES).withColumn(
        "record_key", record_key
    )
    return merge_attributes(crosswalk.join(profiles, "record_key", "left"))


def build_golden_records(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Build one golden record per customer from materialized ``records``, ignoring placeholder emails and phones."""
    placeholder_values = materialize(placeholders(records), "placeholders")
    for rule in ("email", "phone"):
        join_key = f"{rule}_key"
        rule_placeholders = placeholder_values.filter(col("rule") == rule).select(
            col("value").alias(join_key), "n_records"
        )
        cleaned_value = when(col("n_records").isNull(), col(join_key))
        records = (
            lookup(records, rule_placeholders, [join_key])
            .withColumn(join_key, cleaned_value)
            .drop("n_records")
        )
    return (
        records.join(crosswalk, "record_key")
        .groupBy(UNIFIED_ID)
        .agg(
            sort_array(collect_list("record_key")).alias("record_keys"),
            size(collect_set("source")).alias("n_sources"),
            *map(_first_non_null, (*CONTACT_KEYS, *CRM_ATTRIBUTES)),
        )
    )


def find_fuzzy_candidates(records: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find pairs that exact matching misses: records with the same address and names 1 to ``max_edits`` edits apart.

    Address is the blocking key. Placeholder addresses are excluded, which bounds the comparisons per record.
    """
    comparable_records = records.filter(
        col("name_key").isNotNull() & col("address_key").isNotNull()
    ).select("address_key", struct("record_key", "name_key").alias("resident"))
    address_blocks = collect_small_groups(
        comparable_records, ["address_key"], "resident", MAX_RECORDS_PER_MATCH_VALUE
    )
    pairs = address_blocks.select(
        "*", posexplode("members").alias("at", "left")
    ).withColumn(
        "right", explode(F.slice("members", col("at") + 2, MAX_RECORDS_PER_MATCH_VALUE))
    )
    return pairs.select(
        col("left.record_key").alias("left_key"),
        col("right.record_key").alias("right_key"),
        "address_key",
        levenshtein("left.name_key", "right.name_key", max_edits).alias(
            "name_distance"
        ),
    ).filter(col("name_distance") > 0)
