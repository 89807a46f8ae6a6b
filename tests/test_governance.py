"""Tests for masking, statistics and lineage. All secrets are dummy test values."""

import hmac
from bisect import bisect_right
from operator import itemgetter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lakewright.functions.masking import build_hmac_tokenizer
from lakewright.plans.governance import masking, queries
from lakewright.plans.governance.lineage import LakeRun, read_lineage_log, trace_sources
from lakewright.plans.governance.masking import Access
from lakewright.plans.governance.sql import (
    CRM_VIEWS_UNTOKENIZED,
    INSTRUMENTS_UNTOKENIZED,
)
from lakewright.plans.governance.statistics import record_statistics
from lakewright.plans.sales.bronze import SOURCE_TABLES, bronze_name
from lakewright.plans.sales.sql import STAR_ATTRIBUTES
from lakewright.sources.tables import table_path
from lakewright.workspace import scratch_schema
from tests import odd_rows
from tests.support import (
    get_file_mtimes,
    final_plan,
    records,
    run_sql,
    to_sorted_tuples,
)

SECRET = "made-up-secret"

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir"]
)


def token(prefix: str, text: str | None) -> str | None:
    return (
        text
        and hmac.new(SECRET.encode(), (prefix + text).encode(), "sha256").hexdigest()
    )


@parametrize_datasets
def test_masked_views_apply_each_group_policy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    untokenized_rows = run_sql(CRM_VIEWS_UNTOKENIZED, data_dir).to_pylist()
    expected = [
        row | {"email_token": token(f"{row['user_group']}:", row["email_token"])}
        for row in untokenized_rows
    ]
    assert sorted(
        records(queries.crm_masked_views(spark, data_dir, SECRET)), key=str
    ) == sorted(expected, key=str)


@parametrize_datasets
def test_instruments_are_masked_and_equal_numbers_share_a_token(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    untokenized_rows = run_sql(INSTRUMENTS_UNTOKENIZED, data_dir).to_pylist()
    expected = [
        row | {"number_token": token("", row["number_token"])}
        for row in untokenized_rows
    ]
    actual = records(queries.payment_instruments_mask(spark, data_dir, SECRET))
    assert sorted(actual, key=str) == sorted(expected, key=str)


@parametrize_datasets
def test_gold_sales_are_banded_and_tokenized_for_data_science(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for sale in run_sql(STAR_ATTRIBUTES, data_dir).drop_columns("weekday").to_pylist():
        amount = sale["net_amount"]
        customer_id = sale["customer_unified_id"]
        sale["amount_band"] = (
            None
            if amount is None
            else bisect_right([0, 10, 100, 1_000, 10_000], amount)
        )
        for group, hidden_columns in [
            ("operations", ()),
            ("data_science", ("customer_unified_id", "quantity", "net_amount")),
        ]:
            group_fields = {
                "user_group": group,
                "customer_token": token(f"{group}:", customer_id),
            }
            expected.append(sale | dict.fromkeys(hidden_columns) | group_fields)
    sort_key = itemgetter("user_group", "source", "source_txn_id")
    assert sorted(
        records(queries.gold_masked_views(spark, data_dir, SECRET)), key=sort_key
    ) == sorted(expected, key=sort_key)


def test_view_exposes_only_policy_columns_and_secret_is_not_leaked(spark, tmp_path):
    df = spark.createDataFrame(
        [("Ab-12", "a@b.example", "private")],
        "plate string, email string, notes string",
    )
    policy = {"auditors": {"plate": Access.SHAPE, "email": Access.TOKEN}}
    schema = scratch_schema("test")
    masking.publish_masked_views(df, policy, SECRET, str(tmp_path), schema)
    expected_row = {"plate": "Xx-nn", "email_token": token("auditors:", "a@b.example")}
    assert records(spark.sql(f"SELECT * FROM {schema}.auditors")) == [expected_row]

    view_ddl = spark.sql(f"SHOW CREATE TABLE {schema}.auditors").first()[0]
    assert SECRET not in view_ddl
    assert not any(
        value in path.read_bytes()
        for path in get_file_mtimes(tmp_path)
        for value in (SECRET.encode(), b"private")
    )

    plan = final_plan(
        df.select(build_hmac_tokenizer(spark, SECRET)(col("email")))
    ).lower()
    assert not any(
        bytes(byte ^ pad for byte in SECRET.encode()).hex() in plan
        for pad in (0, 0x36, 0x5C)
    )
    assert SECRET not in plan


def test_masking_secret_has_no_default(spark, odd_dir, settings, monkeypatch):
    monkeypatch.delenv(masking.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="supply the masking secret"):
        queries.payment_instruments_mask(spark, odd_dir)
    settings({masking.SECRET_CONFIG_KEY: SECRET})
    assert masking.get_masking_secret(spark) == SECRET


@parametrize_datasets
def test_column_statistics_agree_with_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    for name in SOURCE_TABLES:
        table = pq.read_table(table_path(data_dir, name))
        for ordinal, (column_name, column) in enumerate(
            zip(table.column_names, table.columns, strict=True)
        ):
            n_distinct = (
                None
                if column.type.num_fields
                else pytest.approx(pc.count_distinct(column).as_py(), rel=0.05)
            )
            expected[name, column_name] = (
                ordinal,
                len(column),
                column.null_count,
                n_distinct,
            )
    assert {
        row[:2]: row[2:]
        for row in to_sorted_tuples(queries.catalog_column_statistics(spark, data_dir))
    } == expected


def test_record_statistics_preserves_history(spark, tmp_path):
    for n_rows in (3, 5):
        latest_stats = record_statistics(
            {"numbers": spark.range(n_rows)}, str(tmp_path)
        )
        assert to_sorted_tuples(latest_stats.select("data_type", "n_rows")) == [
            ("bigint", n_rows)
        ]
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path)).select("n_rows")) == [
        (3,),
        (5,),
    ]


def test_schema_change_increments_version_and_lineage_trace_handles_cycles(
    spark, tmp_path
):
    base_df = spark.range(2)
    for df in (base_df, base_df, base_df.withColumn("more", lit(1))):
        with LakeRun(spark, str(tmp_path), "job") as run:
            run.write("a", df, ["outside", "b"])
    with LakeRun(spark, str(tmp_path), "job") as run:
        run.write("b", base_df, ["a", "b"])
    log = read_lineage_log(spark, str(tmp_path))
    assert to_sorted_tuples(log.select("table_name", "schema_version")) == [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("b", 1),
    ]
    assert to_sorted_tuples(trace_sources(log)) == [
        ("a", ["outside"]),
        ("b", ["outside"]),
    ]


def test_lineage_query_traces_every_table_in_build(spark, odd_dir):
    log = sorted(
        records(queries.lake_lineage_log(spark, odd_dir)), key=itemgetter("started_at")
    )
    assert all(row["sources"] and row["outcome"] == "succeeded" for row in log)
    bronze_row_counts = {
        row["table_name"]: row["n_rows"]
        for row in log
        if row["job"] == "bronze_landing"
    }
    assert bronze_row_counts == {
        bronze_name(name): len(odd_rows.TABLES[name]) for name in SOURCE_TABLES
    }
    build_entry, refresh_entry = (
        row for row in log if row["table_name"] == "gold/daily_sales"
    )
    assert (
        build_entry["run_id"] != refresh_entry["run_id"]
        and build_entry["finished_at"] < refresh_entry["started_at"]
    )
    assert build_entry["inputs"] == [
        "silver/customers",
        "silver/product_crosswalk",
        "silver/transactions",
    ]
