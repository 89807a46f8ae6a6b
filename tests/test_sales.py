"""Tests for lakehouse builds and incremental refreshes."""

import pytest
from pyspark.sql.functions import col, collect_list

from lakewright.errors import IntegrityCheckError
from lakewright.plans.customers.incremental import record_table
from lakewright.plans.governance.lineage import read_lineage_log, trace_sources
from lakewright.plans.patterns.sql import CUSTOMER_FEATURES
from lakewright.plans.sales import (
    bronze,
    gold,
    lakehouse,
    marts,
    queries,
    refresh,
    silver,
    sql,
    star,
    transactions,
)
from lakewright.plans.sales.silver import read_silver
from lakewright.sources.files import Folder
from lakewright.sources.tables import read_table
from lakewright.sources.versioned import KeyedTable, PartitionedTable
from lakewright.workspace import materialize, scratch_folder, scratch_schema
from tests import odd_rows
from tests.odd_rows import change, make_crm_event, make_f3_message, sale
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    crash_in,
    data_files,
    append_raw_file,
    final_plan,
    records,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

SURROGATE_KEYS = {
    "customer_sk": "customer_unified_id",
    "product_sk": "product_unified_id",
    "date_sk": "txn_date",
    "channel_sk": "channel",
}


@pytest.fixture(scope="module")
def lake(spark, odd_dir, tmp_path_factory) -> tuple[str, str]:
    """Return the root path and SQL schema of a full lakehouse, rebuilt after a crash between silver and gold."""
    root = str(tmp_path_factory.mktemp("lake"))
    schema = scratch_schema("test")
    with crash_in(lakehouse, "daily_sales"):
        lakehouse.build_lakehouse(spark, odd_dir, root, schema)
    lakehouse.build_lakehouse(spark, odd_dir, root, schema)
    gold.build_marts(spark, root, schema, "2024-07-01")
    return root, schema


@pytest.mark.parametrize(
    ("table", "statement"),
    [
        ("daily_sales", sql.LAKEHOUSE_FULL_BUILD),
        ("revenue_cube", sql.GOLD_REVENUE_CUBE),
        ("revenue_by_segment", sql.REVENUE_BY_SEGMENT_AT_SALE),
        ("customer_features", CUSTOMER_FEATURES),
    ],
    ids=lambda value: value if value.isidentifier() else "sql",
)
def test_gold_tables_are_queryable_via_sql(spark, lake, odd_dir, table, statement):
    expected = run_sql(statement, odd_dir)
    assert_same_rows(
        spark.table(f"{lake[1]}.{table}").select(*expected.column_names), expected
    )


def test_bronze_preserves_all_source_tables(spark, lake, odd_dir):
    bronze_dfs = bronze.read_source_tables(
        bronze.read_changes(spark, lake[0]), lake[0], bronze.SOURCE_TABLES
    )
    for name, df in zip(bronze.SOURCE_TABLES, bronze_dfs, strict=True):
        assert sorted(map(str, records(df))) == sorted(
            map(str, records(read_table(spark, odd_dir, name)))
        )


def test_lineage_log_records_failed_runs_row_counts_and_root_sources(spark, lake):
    root = lake[0]
    lineage_df = read_lineage_log(spark, lake[0])
    runs = {
        ("full_build", "failed"),
        ("full_build", "succeeded"),
        ("star_schema", "succeeded"),
        ("marts", "succeeded"),
    }
    assert set(to_sorted_tuples(lineage_df.select("job", "outcome"))) == runs | {
        ("bronze_landing", "succeeded")
    }
    keyed_tables = {
        silver.TRANSACTIONS_PATH: silver.transaction_table(spark, root),
        silver.DEAD_LETTERS_PATH: silver.dead_letter_table(spark, root),
        silver.CUSTOMERS_PATH: record_table(spark, f"{root}/{silver.CUSTOMERS_PATH}"),
    }
    for name, counts in to_sorted_tuples(
        lineage_df.filter("outcome = 'succeeded'")
        .groupBy("table_name")
        .agg(collect_list("n_rows"))
    ):
        stored_df = (
            keyed_tables[name].read()
            if name in keyed_tables
            else spark.read.parquet(f"{root}/{name}")
        )
        assert {stored_df.count()} == (
            {sum(counts)} if name.startswith(bronze.CHANGES_PATH) else set(counts)
        )
    sources = dict(to_sorted_tuples(trace_sources(lineage_df)))
    assert sources["gold/dim_product"] == ["source/f2_products", "source/f3_catalog"]
    assert sources["gold/daily_sales"] == sorted(
        f"source/{name}" for name in bronze.SOURCE_TABLES
    )


def test_mart_or_fact_table_with_missing_sales_is_not_published(
    spark, odd_dir, tmp_path, monkeypatch
):
    root = str(tmp_path)
    schema = scratch_schema("test")
    lakehouse.build_lakehouse(spark, odd_dir, root, schema)
    star.build_lake_star(spark, root, schema, "2024-07-01")
    mtimes_before = get_file_mtimes(tmp_path / "gold")
    original_daily_sales = lakehouse.daily_sales
    original_fact = star._fact
    monkeypatch.setattr(
        lakehouse,
        "daily_sales",
        lambda *tables: original_daily_sales(*tables).na.drop(),
    )
    monkeypatch.setattr(star, "_fact", lambda *tables: original_fact(*tables).na.drop())
    with pytest.raises(IntegrityCheckError, match="daily sales mart"):
        lakehouse.build_from_bronze(spark, root, schema)
    with pytest.raises(IntegrityCheckError, match="fact table"):
        star.build_lake_star(spark, root, schema, "2024-07-01")
    assert get_file_mtimes(tmp_path / "gold") == mtimes_before
    assert not spark.table(f"{schema}.daily_sales").isEmpty()


def test_crosswalk_join_fanout_fails_integrity_check(spark, lake, tmp_path):
    sales_df, customers_df, products_df = read_silver(spark, lake[0])
    with pytest.raises(IntegrityCheckError):
        transactions.write_keyed_transactions(
            sales_df, customers_df.union(customers_df), products_df, str(tmp_path)
        )
    assert not get_file_mtimes(tmp_path)


def test_customer_join_and_sales_aggregation_avoid_sort_and_collect_set(
    spark, as_if_large
):
    schema = "source string, source_customer_id string, product_unified_id string, day int, quantity bigint"
    purchases = [
        ("1", "p", 1, 2),
        ("2", "p", 1, 3),
        ("1", "q", 1, None),
        ("3", None, 1, 4),
        (None, None, None, None),
    ]
    sales_df = spark.createDataFrame([("f2", *row) for row in purchases], schema)
    sales_df = sales_df.withColumn("net_amount", col("quantity").cast("decimal(18,2)"))
    mappings = [("f2:1", "a"), ("f2:2", "a"), ("f2:3", "b")]
    crosswalk_df = materialize(
        spark.createDataFrame(mappings, "record_key string, customer_unified_id string")
    )
    measures_df = marts.aggregate_sales(
        transactions.with_customer(sales_df, crosswalk_df, "customer_unified_id"), "day"
    )
    assert sorted(to_sorted_tuples(measures_df), key=str) == [
        (1, 4, 2, 2, 9, 9),
        (None, 1, 0, 0, 0, 0),
    ]
    plan = final_plan(measures_df)
    assert "Sort" not in plan and "collect_set" not in plan


def test_replay_requires_only_bronze_layer(spark, lake, odd_dir, tmp_path):
    (tmp_path / "bronze").symlink_to(f"{lake[0]}/bronze")
    lakehouse.replay_transactions(spark, str(tmp_path), "replayed")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "replayed")),
        run_sql(sql.TRANSACTIONS_CONFORM, odd_dir),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_star_schema_join_reconstructs_transactions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    joined_df = queries.star_schema_build(spark, data_dir)
    assert_same_rows(
        joined_df.drop(*SURROGATE_KEYS), run_sql(sql.STAR_ATTRIBUTES, data_dir)
    )
    rows = records(joined_df)
    for surrogate_key, natural_key in SURROGATE_KEYS.items():
        pairs = {(row[surrogate_key], row[natural_key]) for row in rows}
        assert (
            len(pairs)
            == len({key for key, _ in pairs} - {None})
            == len({value for _, value in pairs})
        )


def test_date_dimension_filter_prunes_fact_partitions(spark, lake):
    join_clause = f"{lake[1]}.fact_transactions JOIN {lake[1]}.dim_date USING (date_sk)"
    february_df = spark.sql(f"SELECT source_txn_id FROM {join_clause} WHERE month = 2")
    assert to_sorted_tuples(february_df) == [("8",)]
    assert "dynamicpruningexpression(date_sk" in final_plan(february_df)


def test_surrogate_keys_are_stable_across_rebuilds(spark, lake, odd_dir, as_if_large):
    assert_same_rows(
        queries.star_schema_build(spark, odd_dir), star.read_star(spark, lake[1])
    )


def test_refresh_writes_only_changes_and_recovers_from_crash_between_layers(
    spark, tmp_path
):
    late_changes = [
        change(100_000, "u", sale(3, sold_at="2024-05-05"), "2024-08-01"),
        change(100_001, "d", {"txn_id": 2}, "2024-08-01"),
        change(10, "u", sale(8, sold_at="2024-06-06"), received_at="2024-08-01"),
        change(100_002, "u", sale(10, sold_at="2024-03-20", quantity=7), "2024-08-02"),
    ]
    tables = odd_rows.TABLES | {"f2_changes": odd_rows.F2_CHANGES + late_changes}
    source_dir = write_tables(tmp_path / "sources", **tables)
    root = str(tmp_path / "lake")
    silver_table = silver.transaction_table(spark, root)
    mart = refresh.status_table(spark, root)

    bronze.land_sources(spark, source_dir, root, transactions.TRANSACTION_TABLES)
    assert refresh.refresh_lakehouse(spark, root, "unused", until="2024-08-01")
    initial_folders = mart.version().folders
    with crash_in(PartitionedTable, "merge"):
        refresh.refresh_lakehouse(spark, root, "unused", until="2024-08-02")
    assert silver_table.version().n_written == 3
    assert mart.version().folders == initial_folders

    assert refresh.refresh_lakehouse(spark, root, "unused")
    assert_same_rows(mart.read(), run_sql(sql.LAKEHOUSE_DAILY_REFRESH, source_dir))
    rewritten_dates = {
        day for day, _ in initial_folders.items() ^ mart.version().folders.items()
    }
    assert rewritten_dates == {"2024-03-01", "2024-03-20", "2024-04-01", "2024-05-05"}

    mtimes_before = get_file_mtimes(root)
    assert not refresh.refresh_lakehouse(spark, root, "unused")
    assert get_file_mtimes(root) == mtimes_before
    assert (
        read_lineage_log(spark, root)
        .filter(col("outcome") == "failed")
        .select("run_id")
        .distinct()
        .count()
        == 1
    )


def test_batch_prunes_bronze_partitions_by_ingest_date(spark, tmp_path):
    arrival_times = [
        "2024-08-01",
        "2024-08-02 00:00:00",
        "2024-08-03 05:00:00",
        "2024-08-03 06:00:00",
        "2024-08-04",
    ]
    change_log = [
        change(n, "u", sale(n), received_at=timestamp)
        for n, timestamp in enumerate(arrival_times)
    ]
    root = str(tmp_path / "lake")
    bronze.land_sources(
        spark,
        write_tables(tmp_path / "sources", f2_changes=change_log),
        root,
        ["f2_changes"],
    )
    ledger = silver.bronze_ledger(spark, root)
    bronze_changes = bronze.read_changes(spark, root)
    ledger.open_batch(bronze_changes, "2024-08-02")
    batch = ledger.open_batch(bronze_changes, "2024-08-03 06:00:00")
    # Corrupt the files outside the batch's date range so the test fails if any of them is read.
    out_of_range_files = list(
        tmp_path.glob("lake/**/ingest_date=2024-08-0[14]/*.parquet")
    )
    for file in out_of_range_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert len(out_of_range_files) == 2
    assert to_sorted_tuples(
        bronze.get_batch_changes(batch, bronze_changes).select("sequence_no")
    ) == [(1,), (2,)]


def test_refresh_with_empty_change_logs_loads_snapshot(spark, tmp_path):
    source_dir = write_tables(tmp_path, f2_transactions=odd_rows.F2_TRANSACTIONS)
    assert_same_rows(
        queries.lakehouse_daily_refresh(spark, source_dir),
        run_sql(sql.LAKEHOUSE_DAILY_REFRESH, source_dir),
    )


def test_refresh_propagates_late_arriving_files_to_mart_and_star_schema(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "RANGED_FROM_BYTES", 0)
    # Synthetic customers. The late-arriving CRM event merges the first two; the third is unaffected.
    initial_data = {
        "f2_customers": [
            {"customer_id": 1, "email": "a@mail.example"},
            {"customer_id": 2, "phone": "5550000002"},
            {"customer_id": 3},
        ],
        "f2_products": odd_rows.F2_PRODUCTS,
        "f2_transactions": [
            sale(n, min(n, 3), sold_at=f"2024-03-0{n}") for n in range(1, 7)
        ],
        "f2_changes": [
            change(1, "u", sale(6, 3, sold_at="2024-03-06", quantity=2), "2024-06-30")
        ],
    }
    late_data = {
        "crm_events": [
            make_crm_event(
                1, "A", email="a@mail.example", phone="5550000002", segment="plus"
            )
        ],
        "f2_changes": [
            change(2, "d", {"txn_id": 4}),
            change(3, "u", sale(5, 3, sold_at=None, channel="app")),
        ],
        "f3_messages": [make_f3_message(0, "o1", '{"op": "c"')],
    }
    source_dir = tmp_path / "sources"
    root = str(tmp_path / "lake")
    schema = scratch_schema("test")
    for name in bronze.SOURCE_TABLES:
        append_raw_file(source_dir, name, initial_data.get(name, []))
    lakehouse.build_lakehouse(spark, str(source_dir), root, schema)
    star.build_lake_star(spark, root, schema, "2024-07-01")
    table_paths = (f"{root}/{lakehouse.DAILY_SALES_PATH}", f"{root}/{star.FACT_PATH}")
    files_before = list(map(data_files, table_paths))

    for name, rows in late_data.items():
        append_raw_file(source_dir, name, rows)
    bronze.land_sources(spark, str(source_dir), root, list(late_data))
    scratch = Folder(spark, scratch_folder(spark, "unused").rpartition("/")[0])
    scratch_before = scratch.names()
    with crash_in(star, "gather_partitions"):
        refresh.refresh_lakehouse(spark, root, schema)
    assert refresh.refresh_lakehouse(spark, root, schema)
    assert scratch.names() == scratch_before

    combined_data = {
        name: initial_data.get(name, []) + late_data.get(name, [])
        for name in initial_data | late_data
    }
    combined_dir = write_tables(tmp_path / "all", **combined_data)
    expected = run_sql(sql.LAKEHOUSE_FULL_BUILD, combined_dir)
    assert_same_rows(
        spark.table(f"{schema}.daily_sales").select(*expected.column_names), expected
    )
    assert_same_rows(
        star.read_star(spark, schema).drop(*SURROGATE_KEYS),
        run_sql(sql.STAR_ATTRIBUTES, combined_dir),
    )
    unchanged_partitions = [
        {path.parent.name for path in files & data_files(table_path)}
        for table_path, files in zip(table_paths, files_before)
    ]
    assert unchanged_partitions == [
        {"txn_date=2024-03-03", "txn_date=2024-03-06"},
        {"date_sk=20240303", "date_sk=20240306"},
    ]
    assert to_sorted_tuples(
        silver.dead_letter_table(spark, root).read().select("order_ref", "reason")
    ) == [("o1", "bad_json")]
