"""Gold star schema: a transaction fact table with customer, product, date and channel dimensions.

Surrogate keys are deterministic, so a rebuild from the same input reproduces them. Date keys are
``yyyyMMdd`` and product and channel keys are hashes, so the fact table derives them without joins. Customer
keys are sequential because hashes would collide across billions of rows. Each dimension has one unknown member.

The fact table is partitioned by date key, so filters on the date dimension enable partition pruning.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    floor,
    lit,
    month,
    weekday,
    when,
    xxhash64,
    year,
)

from lakewright.operators.checks import (
    require_referential_integrity,
    require_matching_totals,
)
from lakewright.operators.ordering import with_row_index
from lakewright.operators.projection import single_row, union_all
from lakewright.operators.skew import gather_partitions, lookup
from lakewright.plans.customers.incremental import read_attributes
from lakewright.plans.customers.resolution import UNIFIED_ID, get_customer_attributes
from lakewright.plans.governance.lineage import LakeRun
from lakewright.plans.sales.products import PRODUCT_ID, build_unified_catalog
from lakewright.plans.sales.silver import (
    CUSTOMERS_PATH,
    PRODUCT_CROSSWALK_PATH,
    TRANSACTIONS_PATH,
    SilverTables,
    build_silver,
    read_silver,
)
from lakewright.plans.sales.transactions import (
    reconciliation_measures,
    control_totals,
    txn_date,
    with_customer,
    with_product,
)
from lakewright.sources.catalog import quoted
from lakewright.sources.files import Folder
from lakewright.sources.tables import read_table
from lakewright.sources.versioned import KeyedTable
from lakewright.workspace import (
    materialize,
    observe_metrics,
    scratch_folder,
    scratch_schema,
    scratch_scope,
    run_concurrently,
)

UNKNOWN_KEY = -1

FACT_PATH = "gold/fact_transactions"
_CUSTOMER_KEYS_PATH = "metadata/customer_keys"
_DIMENSION_INPUTS = {
    "gold/dim_customer": [CUSTOMERS_PATH],
    "gold/dim_product": [PRODUCT_CROSSWALK_PATH],
    "gold/dim_date": [TRANSACTIONS_PATH],
    "gold/dim_channel": [TRANSACTIONS_PATH],
}


class StagedStar(NamedTuple):
    """Validated fact and dimension tables, staged in scratch directories for publishing."""

    fact: DataFrame
    dimensions: dict[str, DataFrame]


def _key_or_unknown(key: Column, name: str) -> Column:
    return coalesce(key.cast("bigint"), lit(UNKNOWN_KEY)).alias(name)


def _hash_key(natural_key: str, name: str) -> Column:
    return _key_or_unknown(
        when(col(natural_key).isNotNull(), xxhash64(natural_key)), name
    )


def _date_key(date_col: Column) -> Column:
    return _key_or_unknown(
        year(date_col).cast("bigint") * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col),
        "date_sk",
    )


def _with_unknown_member(members: DataFrame) -> DataFrame:
    """Add the unknown member to a dimension whose first column is its surrogate key."""
    return union_all(
        [
            members,
            single_row(members.sparkSession, **{members.columns[0]: lit(UNKNOWN_KEY)}),
        ]
    )


def _build_date_dimension(date_channel_pairs: DataFrame) -> DataFrame:
    date_col = col("txn_date")
    dates = date_channel_pairs.select("txn_date").na.drop().distinct()
    calendar_columns = {
        "year": year(date_col),
        "month": month(date_col),
        "weekday": weekday(date_col) + 1,
    }
    return dates.select(_date_key(date_col), date_col).withColumns(calendar_columns)


def _build_product_dimension(crosswalk: DataFrame) -> DataFrame:
    return build_unified_catalog(crosswalk).select(
        _hash_key(PRODUCT_ID, "product_sk"), "*"
    )


def _build_channel_dimension(date_channel_pairs: DataFrame) -> DataFrame:
    return (
        date_channel_pairs.select(_hash_key("channel", "channel_sk"), "channel")
        .na.drop()
        .distinct()
    )


def _fact(silver: SilverTables, numbered_customers: DataFrame) -> DataFrame:
    customer_keys = numbered_customers.select(UNIFIED_ID, "customer_sk")
    record_keys = lookup(
        silver.customers, customer_keys, [UNIFIED_ID], "inner", hashed=True
    )
    sales_with_products = with_product(silver.transactions, silver.products, PRODUCT_ID)
    return with_customer(
        sales_with_products,
        materialize(record_keys.drop(UNIFIED_ID), "customer-keys"),
        "customer_sk",
    ).select(
        "source",
        "source_txn_id",
        _key_or_unknown(col("customer_sk"), "customer_sk"),
        _hash_key(PRODUCT_ID, "product_sk"),
        _hash_key("channel", "channel_sk"),
        "status",
        "quantity",
        "net_amount",
        _date_key(col("occurred_at").cast("date")),
    )


def _customer_key_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of all assigned customer surrogate keys. Unlike the published dimension, it updates atomically."""
    schema = f"customer_sk bigint, {UNIFIED_ID} string"
    return KeyedTable(
        spark, f"{root}/{_CUSTOMER_KEYS_PATH}", schema, [UNIFIED_ID], ["customer_sk"]
    )


def has_star(spark: SparkSession, root: str) -> bool:
    return Folder(spark, root).exists(FACT_PATH)


def _with_age(customers: DataFrame, as_of: str) -> DataFrame:
    """Add ``age`` in completed years on ``as_of``, or null if the birth date is later."""
    birth_date = col("birth_date")
    as_of_date = lit(as_of).cast("date")
    age = floor((_date_key(as_of_date) - _date_key(birth_date)) / 10_000)
    return customers.withColumn("age", when(birth_date <= as_of_date, age).cast("int"))


def _stage_and_validate(
    silver: SilverTables, sales: DataFrame, numbered_customers: DataFrame, as_of: str
) -> StagedStar:
    """Stage all dimensions and the fact rows for ``sales``. Raise on orphan keys or mismatched control totals."""
    fact, date_channel_pairs = run_concurrently(
        sales.sparkSession,
        partial(_fact, silver._replace(transactions=sales), numbered_customers),
        partial(
            materialize,
            silver.transactions.select(txn_date(), "channel").distinct(),
            "occasions",
        ),
    )
    fact, observation = observe_metrics(fact, **reconciliation_measures())
    members = (
        _with_age(numbered_customers, as_of),
        _build_product_dimension(silver.products),
        _build_date_dimension(date_channel_pairs),
        _build_channel_dimension(date_channel_pairs),
    )
    expected_totals, fact, *dimensions = run_concurrently(
        fact.sparkSession,
        partial(control_totals, sales),
        partial(materialize, fact, "fact"),
        *(
            partial(materialize, _with_unknown_member(df), "dimension")
            for df in members
        ),
    )
    require_matching_totals("fact table", expected_totals, observation.get)
    require_referential_integrity(fact, {df.columns[0]: df for df in dimensions})
    return StagedStar(fact, dict(zip(_DIMENSION_INPUTS, dimensions, strict=True)))


def stage_star_update(
    silver: SilverTables, sales: DataFrame, customers: DataFrame, root: str, as_of: str
) -> StagedStar:
    """Stage the current dimensions and the fact rows for ``sales``, a subset of the silver transactions.

    Existing customers keep their surrogate keys, so the remaining fact rows stay valid.
    """
    key_table = _customer_key_table(customers.sparkSession, root)
    existing_keys = key_table.read()
    next_key = existing_keys.agg(coalesce(F.max("customer_sk") + 1, lit(0))).scalar()
    keyed_df = materialize(
        customers.join(existing_keys, UNIFIED_ID, "left").select(
            "customer_sk", *customers.columns
        )
    )
    is_new = col("customer_sk").isNull()
    new_customers = with_row_index(keyed_df.filter(is_new), [UNIFIED_ID])
    new_customers = materialize(
        new_customers.withColumn("customer_sk", col("row_index") + next_key).drop(
            "row_index"
        )
    )
    key_table.upsert(new_customers.select("customer_sk", UNIFIED_ID))
    key_table.compact()
    return _stage_and_validate(
        silver, sales, keyed_df.filter(~is_new).unionByName(new_customers), as_of
    )


def publish_star(
    run: LakeRun, star: StagedStar, schema: str, dates: DataFrame | None = None
) -> None:
    """Overwrite the dimensions and either the whole fact table or only its partitions for ``dates``."""
    date_keys = None if dates is None else dates.select(_date_key(col("txn_date")))
    inputs = [TRANSACTIONS_PATH, CUSTOMERS_PATH, PRODUCT_CROSSWALK_PATH]
    run_concurrently(
        run.spark,
        lambda: run.publish(
            FACT_PATH,
            gather_partitions(star.fact, "date_sk"),
            inputs,
            schema,
            "date_sk",
            date_keys,
        ),
        *(
            partial(run.publish, name, df, _DIMENSION_INPUTS[name], schema)
            for name, df in star.dimensions.items()
        ),
    )


def build_star(
    silver: SilverTables, customers: DataFrame, root: str, schema: str, as_of: str
) -> None:
    """Validate keys and totals, then write the five tables under ``root/gold`` and register them in ``schema``.

    ``customers`` has one row of attributes per unified ID. Ages are calculated on the ``as_of`` date.
    """
    spark = customers.sparkSession
    with LakeRun(spark, root, "star_schema") as run, scratch_scope(spark):
        numbered_customers = with_row_index(customers, [UNIFIED_ID], "customer_sk")
        star = _stage_and_validate(
            silver, silver.transactions, numbered_customers, as_of
        )
        customer_keys = numbered_customers.select("customer_sk", UNIFIED_ID)
        run_concurrently(
            spark,
            lambda: publish_star(run, star, schema),
            lambda: _customer_key_table(spark, root).replace(customer_keys),
        )


def build_lake_star(spark: SparkSession, root: str, schema: str, as_of: str) -> None:
    """Run ``build_star`` on the silver tables of the lake at ``root``."""
    build_star(
        read_silver(spark, root),
        read_attributes(spark, f"{root}/{CUSTOMERS_PATH}"),
        root,
        schema,
        as_of,
    )


def build_scratch_star(spark: SparkSession, data_dir: str, as_of: str) -> str:
    """Build the star schema from raw tables in a scratch directory and return its SQL schema name."""
    silver = build_silver(spark, data_dir)
    schema = scratch_schema("gold")
    customers = get_customer_attributes(
        read_table(spark, data_dir, "crm_events"), silver.customers
    )
    build_star(silver, customers, scratch_folder(spark, "lake"), schema, as_of)
    return schema


def publish_customers(customers: DataFrame, root: str, schema: str, as_of: str) -> None:
    """Publish only the customer dimension, for a lake without a star schema."""
    with LakeRun(customers.sparkSession, root, "customer_dimension") as run:
        numbered_customers = with_row_index(customers, [UNIFIED_ID], "customer_sk")
        run.publish(
            "gold/dim_customer",
            _with_unknown_member(_with_age(numbered_customers, as_of)),
            [CUSTOMERS_PATH],
            schema,
        )


def read_star(spark: SparkSession, schema: str) -> DataFrame:
    """Read the fact and dimension tables via SQL and join them. The skewed walk-in account key is salted."""

    def query_table(name: str, columns: str) -> DataFrame:
        return spark.sql(f"SELECT {columns} FROM {quoted(schema)}.{name}")

    attributes = {
        "customer": f"{UNIFIED_ID}, segment",
        "product": f"{PRODUCT_ID}, category_key",
        "date": "txn_date, weekday",
        "channel": "channel",
    }
    joined_df = query_table("fact_transactions", "*")
    for name, columns in reversed(attributes.items()):
        joined_df = lookup(
            joined_df,
            query_table(f"dim_{name}", f"{name}_sk, {columns}"),
            [f"{name}_sk"],
            "inner",
            hashed=True,
        )
    key_columns = ", ".join(f"{name}_sk" for name in attributes)
    attribute_columns = ", ".join(attributes.values())
    columns = f"source, source_txn_id, {key_columns}, {attribute_columns}, status, quantity, net_amount"
    return spark.sql(f"SELECT {columns} FROM {{star}}", star=joined_df)
