"""Tests for storing snapshots and CDC events from the sales systems."""

from datetime import datetime

from lakewright.operators.dedup import drop_deleted
from lakewright.plans.changes import f2, f3, queries
from lakewright.plans.changes.sql import F2_CDC_MERGE, F3_CDC_CURRENT
from lakewright.sources.files import Folder
from lakewright.sources.replica import ParquetReplica
from lakewright.sources.tables import read_table, read_tables
from lakewright.streaming.sql import F3_DEAD_LETTERS
from tests import odd_rows
from tests.odd_rows import make_f3_message, order
from tests.support import (
    assert_same_rows,
    crash_in,
    make_raw_df,
    run_sql,
    to_sorted_tuples,
)


def test_merge_is_order_independent_idempotent_and_crash_safe(spark, odd_dir, tmp_path):
    snapshot, changes = read_tables(spark, odd_dir, "f2_transactions", "f2_changes")
    table_dir = str(tmp_path)
    table = f2.transaction_table(spark, str(tmp_path))
    f2.merge_changes(snapshot, changes.filter("lsn > 10"), table_dir)
    rows_before_crash = to_sorted_tuples(table.read())
    with crash_in(Folder, "create_text"):
        f2.merge_changes(snapshot, changes.filter("lsn <= 10"), table_dir)
    assert to_sorted_tuples(table.read()) == rows_before_crash
    for replayed_changes in (changes.filter("lsn <= 10"), changes):
        f2.merge_changes(snapshot, replayed_changes, table_dir)
        assert_same_rows(drop_deleted(table.read()), run_sql(F2_CDC_MERGE, odd_dir))


def test_adjacent_extracts_contain_each_dated_sale_once(spark, odd_dir, tmp_path):
    replica = ParquetReplica(spark, odd_dir)
    for start_month, end_month in [(1, 3), (3, 4), (3, 4), (4, 7)]:
        start = datetime(2024, start_month, 1)
        end = datetime(2024, end_month, 1)
        extracted = f2.extract_period(
            replica, str(tmp_path), start, end, ["txn_id"], ["category"]
        )
        assert extracted.columns == ["txn_id", "category"]
    dated_txn_ids = sorted(
        (sale["txn_id"],) for sale in odd_rows.F2_TRANSACTIONS if sale["sold_at"]
    )
    assert (
        to_sorted_tuples(spark.read.parquet(str(tmp_path)).select("txn_id"))
        == dated_txn_ids
    )


def test_invalid_messages_are_written_to_dead_letters(spark, odd_dir, tmp_path):
    f3.write_current_orders(read_table(spark, odd_dir, "f3_messages"), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "dead_letters")),
        run_sql(F3_DEAD_LETTERS, odd_dir),
    )


def test_lsn_must_be_bigint_and_delete_needs_no_after_image(spark):
    # These synthetic payloads deliberately deviate from the topic's usual schema.
    payloads = [
        order("7"),
        order(7.5),
        order(2**63),
        order(2**63 - 1),
        '{"op": "d", "lsn": 1, "after": "gone"}',
    ]
    messages = make_raw_df(
        spark,
        "f3_messages",
        (make_f3_message(n, "o", payload) for n, payload in enumerate(payloads)),
    )
    reasons = dict(
        to_sorted_tuples(f3.parse_messages(messages).select("log_offset", "reason"))
    )
    assert reasons == dict(enumerate(["no_lsn", "no_lsn", "no_lsn", None, None]))


def test_message_outcome_counts_reconcile_with_deliveries_and_current_orders(
    spark, sample_dir
):
    daily_counts = [
        row
        for row in to_sorted_tuples(queries.change_log_accounting(spark, sample_dir))
        if row[0] == "f3"
    ]
    assert all(
        n_delivered == sum(outcome_counts)
        for _, _, n_delivered, *outcome_counts in daily_counts
    )
    assert (
        sum(row[2] for row in daily_counts)
        == read_table(spark, sample_dir, "f3_messages").count()
    )
    assert (
        sum(row[-1] for row in daily_counts)
        == run_sql(F3_CDC_CURRENT, sample_dir).num_rows
    )
