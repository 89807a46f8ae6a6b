"""Conform customer records from the three systems to a common schema with normalized contact keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from lakewright.functions.text import email_key, fold, name_key, phone_key, source_key
from lakewright.operators.dedup import drop_deleted
from lakewright.operators.projection import union_all
from lakewright.plans.customers.crm import (
    CONTACT_COLUMNS,
    VERSION_ORDER,
    get_latest_versions,
)
from lakewright.sources.tables import read_tables

CUSTOMER_TABLES = ("crm_events", "f2_customers", "f3_accounts")
CONTACT_KEYS = ("name_key", "address_key", "email_key", "phone_key")


def _record(
    source: str, id_column: str, name: Column, contact_prefix: str = ""
) -> list[Column]:
    return [
        source_key(lit(source), col(id_column)).alias("record_key"),
        lit(source).alias("source"),
        name_key(name).alias("name_key"),
        fold(col(f"{contact_prefix}address")).alias("address_key"),
        email_key(col(f"{contact_prefix}email")).alias("email_key"),
        phone_key(col(f"{contact_prefix}phone")).alias("phone_key"),
    ]


def conform_crm_records(
    events: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Conform the latest version of each CRM record, including deleted ones. ``extra_columns`` pass through as is."""
    versions = get_latest_versions(events, [*CONTACT_COLUMNS, *extra_columns])
    return versions.select(
        *_record("f1", "crm_id", col("full_name")),
        "is_deleted",
        *VERSION_ORDER,
        *extra_columns,
    )


def conform_f2_records(customers: DataFrame) -> DataFrame:
    return customers.select(
        *_record("f2", "customer_id", concat_ws(" ", "first_name", "last_name")),
        "is_deleted",
    )


def conform_f3_records(accounts: DataFrame) -> DataFrame:
    is_deleted = col("deleted_at").isNotNull().alias("is_deleted")
    return accounts.select(
        *_record("f3", "account_code", col("holder"), "contact."), is_deleted
    )


def get_active_records(
    events: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    extra_crm_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-deleted customer record, identified by a ``record_key`` such as ``f2:17``."""
    records = union_all(
        [
            conform_crm_records(events, extra_crm_columns),
            conform_f2_records(customers),
            conform_f3_records(accounts),
        ]
    )
    return drop_deleted(records).drop(*VERSION_ORDER)


def read_records(
    spark: SparkSession, data_dir: str, extra_crm_columns: Sequence[str] = ()
) -> DataFrame:
    return get_active_records(
        *read_tables(spark, data_dir, *CUSTOMER_TABLES), extra_crm_columns
    )
