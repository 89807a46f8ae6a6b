"""Incrementally update a persisted crosswalk from CRM events, re-resolving only the customers they can affect.

The table stores each record's unified id and contact keys and, for CRM records, the attributes and
their source version. Updates write only the changed records. Deleted CRM records remain as tombstones
with no unified id, so that a late-arriving event cannot restore them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct

from lakewright.functions.cleaning import first_matching_label, is_true
from lakewright.functions.text import source_key
from lakewright.operators.dedup import drop_deleted, collect_small_groups
from lakewright.operators.projection import union_all
from lakewright.operators.skew import among
from lakewright.plans.customers.contacts import (
    CONTACT_KEYS,
    conform_crm_records,
    conform_f2_records,
    conform_f3_records,
)
from lakewright.plans.customers.crm import VERSION_ORDER
from lakewright.plans.customers.resolution import (
    DIMENSION_ATTRIBUTES,
    MAX_RECORDS_PER_MATCH_VALUE,
    UNIFIED_ID,
    merge_attributes,
    build_match_groups,
    extract_match_values,
    assign_unified_ids,
)
from lakewright.sources.versioned import KeyedTable, Progress, Version
from lakewright.workspace import materialize, materialize_with_count

RECORD_SCHEMA = (
    f"record_key string, source string, {', '.join(f'{name} string' for name in CONTACT_KEYS + DIMENSION_ATTRIBUTES)}, "
    f"is_deleted boolean, updated_at timestamp_ntz, event_id bigint, {UNIFIED_ID} string, revision int"
)
_MATCH_KEYS = ["value", "rule"]


def record_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, RECORD_SCHEMA, ["record_key"], ["revision"])


def read_crosswalk(
    spark: SparkSession, table_dir: str, repeatedly: bool = False
) -> DataFrame:
    """Read a snapshot of the current crosswalk. Later updates do not affect the returned DataFrame."""
    return drop_deleted(record_table(spark, table_dir).read(repeatedly)).select(
        "record_key", UNIFIED_ID
    )


def read_attributes(
    spark: SparkSession, table_dir: str, repeatedly: bool = False
) -> DataFrame:
    """Read each customer's current segment, city, birth date and gender."""
    return merge_attributes(
        drop_deleted(record_table(spark, table_dir).read(repeatedly))
    )


def _with_next_revision(records: DataFrame, table: KeyedTable) -> DataFrame:
    return records.withColumn("revision", lit(table.version().number + 1))


def build_crosswalk(
    events: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    table_dir: str,
    progress: Progress | None = None,
) -> Version:
    """Run full entity resolution on all records and overwrite the stored crosswalk."""
    table = record_table(events.sparkSession, table_dir)
    records = union_all(
        [
            conform_crm_records(events, DIMENSION_ATTRIBUTES),
            conform_f2_records(customers),
            conform_f3_records(accounts),
        ]
    )
    records = materialize(records, "records")
    return table.replace(
        _with_next_revision(
            records.join(
                assign_unified_ids(drop_deleted(records)), "record_key", "left"
            ),
            table,
        ),
        progress,
    )


def _filter_newer_versions(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Return records in ``events`` that are new or newer than ``stored``, which is first filtered to the same keys."""
    incoming_keys = events.select(
        source_key(lit("f1"), col("crm_id")).alias("record_key")
    ).distinct()
    version = struct(*VERSION_ORDER)
    stored_versions = stored.join(incoming_keys, "record_key", "left_semi").select(
        "record_key", version.alias("known")
    )
    incoming = conform_crm_records(events, DIMENSION_ATTRIBUTES).join(
        stored_versions, "record_key", "left"
    )
    return incoming.filter(col("known").isNull() | (version > col("known"))).drop(
        "known"
    )


def _find_shared_match_values(records: DataFrame, of: DataFrame) -> DataFrame:
    """Return the match values of active ``records`` that also occur in an active record in ``of``.

    The lookup values are materialized first so their size is known; if it is small, ``records`` is not shuffled.
    """
    lookup_values = materialize(
        extract_match_values(drop_deleted(of)).select(*_MATCH_KEYS).distinct(), "values"
    )
    return among(extract_match_values(drop_deleted(records), UNIFIED_ID), lookup_values)


def _resolve_changed_records(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``updates`` and any stored records they reassign to another customer, with their new unified ids.

    Links can change only at an updated record's old or new match values, excluding values shared by enough
    unchanged records to remain placeholders. Customers with one of the remaining values or an updated record
    are re-resolved and may merge or split. All other customers keep their ids.
    """
    replaced, unchanged = (
        among(stored, updates.select("record_key"), how)
        for how in ("left_semi", "left_anti")
    )
    replaced = materialize(replaced, "replaced")
    candidate_groups = collect_small_groups(
        _find_shared_match_values(unchanged, of=union_all([replaced, updates])),
        _MATCH_KEYS,
        UNIFIED_ID,
        MAX_RECORDS_PER_MATCH_VALUE,
    )
    affected_ids = candidate_groups.select(explode("members").alias(UNIFIED_ID)).union(
        replaced.select(UNIFIED_ID)
    )
    affected_ids = materialize(affected_ids.distinct(), "affected")
    affected_records = materialize(
        union_all([among(unchanged, affected_ids), updates]), "reopened"
    )

    groups = build_match_groups(
        _find_shared_match_values(union_all([unchanged, updates]), of=affected_records)
    )
    crosswalk = assign_unified_ids(drop_deleted(affected_records), groups)
    resolved = affected_records.withColumnRenamed(UNIFIED_ID, "old_id").join(
        crosswalk, "record_key", "left"
    )
    return resolved.filter(~is_true(col("old_id") == col(UNIFIED_ID))).drop("old_id")


def apply_events(
    events: DataFrame, table_dir: str, progress: Progress | None = None
) -> int:
    """Apply CRM events to the stored crosswalk and return the number of records written.

    If there are no new records or newer versions, only ``progress`` is committed, if provided.
    """
    table = record_table(events.sparkSession, table_dir)
    stored = table.read(repeatedly=True)
    updates, n_updates = materialize_with_count(
        _filter_newer_versions(events, stored), "arrivals"
    )
    if not n_updates and not progress:
        return 0
    changed = (
        _resolve_changed_records(stored, updates) if n_updates else stored.limit(0)
    )
    table.compact()
    return table.upsert(_with_next_revision(changed, table), progress).n_written


def compare_crosswalks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each record's old and new unified id, classified as ``added``, ``removed``, ``moved`` or ``same``."""
    old_id = col("old_unified_id")
    new_id = col("new_unified_id")
    joined = old.toDF("record_key", "old_unified_id").join(
        new.toDF("record_key", "new_unified_id"), "record_key", "full"
    )
    change_conditions = {
        "added": old_id.isNull(),
        "removed": new_id.isNull(),
        "same": old_id == new_id,
    }
    return joined.withColumn(
        "change_kind", first_matching_label(change_conditions).otherwise("moved")
    )
