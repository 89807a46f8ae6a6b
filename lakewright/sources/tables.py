"""Raw tables and their schemas. Explicit schemas avoid running a Spark job for schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SALE = (
    "customer_id bigint, product_id bigint, sold_at timestamp_ntz, quantity int, "
    "amount decimal(12,2), discount decimal(12,2), channel string, status string"
)

SCHEMAS = {
    "payments_raw": (
        "id string, name string, company_id string, amount double, status string, "
        "created_at string, paid_at string, landed_at timestamp_ntz"
    ),
    "landing_objects": "object_key string, landed_at timestamp_ntz, body string",
    "station_responses": "response_id bigint, url string, polled_at timestamp_ntz, http_status int, body string",
    "crm_events": (
        "event_id bigint, received_at timestamp_ntz, crm_id string, updated_at timestamp_ntz, "
        "is_deleted boolean, full_name string, email string, phone string, address string, city string, "
        "birth_date string, gender string, segment string, social_id string, notes string"
    ),
    "crm_api_responses": (
        "response_id bigint, url string, received_at timestamp_ntz, http_status int, retry_after int, body string"
    ),
    "f2_customers": (
        "customer_id bigint, first_name string, last_name string, email string, phone string, "
        "address string, card_number string, is_deleted boolean"
    ),
    "f2_products": "product_id bigint, product_name string, category string, list_price decimal(12,2)",
    "f2_transactions": f"txn_id bigint, {_SALE}",
    "f2_changes": (
        f"lsn bigint, txn_id bigint, op string, committed_at timestamp_ntz, received_at timestamp_ntz, {_SALE}"
    ),
    "f3_accounts": (
        "account_code string, holder string, contact struct<email: string, phone: string, address: string>, "
        "bank_account string, deleted_at timestamp_ntz"
    ),
    "f3_catalog": "sku string, title string, category_path array<string>, price_cents bigint",
    "f3_messages": "log_offset bigint, shard bigint, received_at timestamp_ntz, order_ref string, payload string",
    "match_reviews": "review_id bigint, queued_at timestamp_ntz, crm_id string, customer_id bigint, is_match boolean",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table: a Parquet file or directory named ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty and prunes from unions."""
    return spark.createDataFrame([], schema).limit(0)
