"""Customer jobs that read a directory of raw tables. Any output is written to scratch folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakewright.functions.dates import timestamp_ntz_literal
from lakewright.plans.customers import crm, crm_pages, incremental, resolution
from lakewright.plans.customers.contacts import CUSTOMER_TABLES, read_records
from lakewright.plans.customers.link_paths import find_link_paths
from lakewright.plans.customers.match_weights import compute_match_weights
from lakewright.plans.customers.matching import attach_pair_contacts, score_queue
from lakewright.sources.sinks import replace_parquet
from lakewright.sources.tables import read_table, read_tables
from lakewright.workspace import materialize, scratch_folder


def crm_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver CRM table with the latest version of each customer, excluding deleted records."""
    customers = crm.get_current_customers(read_table(spark, data_dir, "crm_events"))
    return replace_parquet(customers, scratch_folder(spark, "crm"))


def crm_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 dimension that tracks each CRM customer's segment and city."""
    history = crm.segment_history(read_table(spark, data_dir, "crm_events"))
    return replace_parquet(history, scratch_folder(spark, "segment-history"))


def crm_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated CRM events from the landed API pages reachable through each pull's pagination cursors."""
    events = crm_pages.extract_page_events(
        crm_pages.get_reachable_pages(read_table(spark, data_dir, "crm_api_responses"))
    )
    return replace_parquet(events, scratch_folder(spark, "crm-events"))


def crm_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CRM pull reached its last page and, if not, which page to retry."""
    return crm_pages.audit_pulls(
        crm_pages.get_reachable_pages(read_table(spark, data_dir, "crm_api_responses"))
    )


def contacts_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customer records from all three systems with normalized name, address, email and phone."""
    return read_records(spark, data_dir)


def customer_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crosswalk that maps each customer record to its unified ID."""
    return resolution.resolve_customers(
        read_records(spark, data_dir), scratch_folder(spark, "customers")
    ).crosswalk


def customer_resolve_incremental(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-06-01"
) -> DataFrame:
    """Compare the crosswalk before and after applying the CRM events received at or after ``cutoff``."""
    events, customers, accounts = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    folder = scratch_folder(spark, "crosswalk")
    is_before_cutoff = col("received_at") < timestamp_ntz_literal(cutoff)
    incremental.build_crosswalk(
        events.filter(is_before_cutoff), customers, accounts, folder
    )
    previous_crosswalk = incremental.read_crosswalk(spark, folder)
    incremental.apply_events(events.filter(~is_before_cutoff), folder)
    return incremental.compare_crosswalks(
        previous_crosswalk, incremental.read_crosswalk(spark, folder)
    )


def customer_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer master table: one golden record per unified customer, with its source IDs."""
    records = materialize(
        read_records(spark, data_dir, resolution.CRM_ATTRIBUTES), "records"
    )
    golden_records = resolution.build_golden_records(
        records, resolution.assign_unified_ids(records)
    )
    return replace_parquet(golden_records, scratch_folder(spark, "master"))


def customer_link_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's hop count from its unified ID in the match graph, and the edge used to reach it."""
    return find_link_paths(read_records(spark, data_dir))


def customer_fuzzy_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record pairs with the same address and similar names for manual review."""
    return resolution.find_fuzzy_candidates(read_records(spark, data_dir))


def customer_match_model(
    spark: SparkSession, data_dir: str, train_before: str = "2024-05-15"
) -> DataFrame:
    """Score the review queue of candidate CRM/F2 matches with a model trained on earlier review labels."""
    queue, events, customers = read_tables(
        spark, data_dir, "match_reviews", "crm_events", "f2_customers"
    )
    return score_queue(queue, events, customers, train_before).scores


def customer_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the review queue without labels, reporting each contact field's contribution to the match odds."""
    return compute_match_weights(
        attach_pair_contacts(
            *read_tables(spark, data_dir, "match_reviews", "crm_events", "f2_customers")
        )
    )
