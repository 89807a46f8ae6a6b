"""Test that streaming results match batch results with incremental input, failures and restarts."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakewright.errors import TableMismatchError
from lakewright.operators.dedup import drop_deleted
from lakewright.plans.changes.f2 import transaction_table
from lakewright.plans.changes.sql import F2_CDC_MERGE
from lakewright.plans.payments.cleaning import PAYMENT_SCHEMA
from lakewright.plans.payments.sql import PAYMENTS_CSV_INGEST
from lakewright.plans.payments.summary import read_summary, update_summary
from lakewright.plans.sales.products import read_product_crosswalk
from lakewright.plans.stations.history import HISTORY_SCHEMA, read_history
from lakewright.sources.sinks import read_parquet
from lakewright.sources.tables import read_table, table_path
from lakewright.streaming import changes, payments, sql, stations
from lakewright.streaming.runner import TriggerConfig
from tests import odd_rows
from tests.odd_rows import make_f3_message, order, make_snapshot, station
from tests.support import (
    assert_same_rows,
    crash_in,
    data_files,
    append_raw_file,
    run_sql,
    to_sorted_tuples,
    write_files,
)

N_PARTS = 3


def delete_last_commit(target: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a write, forcing a batch replay on restart."""
    commits_dir = target / "_checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_in_parts(tmp_path):
    """Provide a runner that appends edge-case tables in parts, runs a stream after each and returns the target path."""

    def run(start_stream, *tables: str, in_order: bool = False) -> str:
        target = tmp_path / "target"
        for part in range(N_PARTS):
            sources = []
            for name in tables:
                rows = list(odd_rows.TABLES[name])
                if not in_order:
                    random.Random(1).shuffle(rows)
                start, end = (len(rows) * n // N_PARTS for n in (part, part + 1))
                sources.append(append_raw_file(tmp_path, name, rows[start:end]))
            start_stream(*sources, str(target)).awaitTermination()
            if part == 1:
                delete_last_commit(target)
        return str(target)

    return run


def test_bronze_stores_rows_exactly_once_and_replays_them(spark, run_in_parts, odd_dir):
    sources = {"f1": "crm_events", "f2": "f2_changes", "f3": "f3_messages"}
    output_dir = run_in_parts(
        partial(changes.stream_to_bronze, spark), *sources.values()
    )
    bronze_df = changes.read_bronze(spark, output_dir)
    assert_same_rows(bronze_df.drop("payload"), run_sql(sql.BRONZE_ENVELOPES, odd_dir))
    assert (Path(output_dir) / "source=f3/ingest_date=2024-03-11").is_dir()
    for source, name in sources.items():
        assert_same_rows(
            changes.replay_bronze(bronze_df, source), read_table(spark, odd_dir, name)
        )


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, settings, odd_dir, tmp_path
):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
            "spark.sql.files.minPartitionNum": "4",
        }
    )
    for shard in range(4):
        f3_path = append_raw_file(
            tmp_path,
            "f3_messages",
            (make_f3_message(n, f"o{n}", order(n), shard) for n in range(1_000)),
        )
    other_paths = (table_path(odd_dir, name) for name in ("crm_events", "f2_changes"))
    changes.stream_to_bronze(
        spark, *other_paths, f3_path, str(tmp_path / "bronze")
    ).awaitTermination()
    assert len(data_files(tmp_path / "bronze/source=f3/ingest_date=2024-03-11")) == 4


def test_upserts_do_not_overwrite_newer_changes(spark, run_in_parts, odd_dir):
    initial_df = read_table(spark, odd_dir, "f2_transactions")
    output_dir = run_in_parts(partial(changes.stream_upserts, initial_df), "f2_changes")
    stored_df = transaction_table(spark, output_dir).read()
    assert_same_rows(drop_deleted(stored_df), run_sql(F2_CDC_MERGE, odd_dir))
    assert to_sorted_tuples(stored_df.filter("is_deleted")) == [
        (7, *[None] * 8, 20_000, True),
        (51, *[None] * 8, 13, True),
    ]


def test_dead_letters_are_written_exactly_once(spark, run_in_parts, odd_dir):
    output_dir = run_in_parts(
        partial(changes.stream_dead_letters, spark), "f3_messages"
    )
    assert_same_rows(
        read_parquet(spark, output_dir, changes.DEAD_LETTER_SCHEMA),
        run_sql(sql.F3_DEAD_LETTERS, odd_dir),
    )


def test_changes_are_enriched_exactly_once(spark, run_in_parts, odd_dir):
    products_df = read_product_crosswalk(spark, odd_dir)
    output_dir = run_in_parts(
        lambda source, target: changes.stream_enriched(source, products_df, target),
        "f2_changes",
    )
    assert_same_rows(
        read_parquet(spark, output_dir, changes.ENRICHED_SCHEMA),
        run_sql(sql.F2_ENRICH_STREAM, odd_dir),
    )


def test_summary_includes_late_payments_and_rejects_batch_job_updates(
    spark, run_in_parts, odd_dir
):
    output_dir = run_in_parts(partial(payments.stream_summary, spark), "payments_raw")
    with pytest.raises(TableMismatchError, match="another job"):
        update_summary(read_table(spark, odd_dir, "payments_raw"), output_dir)
    assert_same_rows(
        read_summary(spark, output_dir), run_sql(sql.PAYMENTS_SUMMARY_STREAM, odd_dir)
    )


def test_deduplicates_across_restarts(spark, run_in_parts, odd_dir):
    output_dir = run_in_parts(partial(payments.stream_distinct, spark), "payments_raw")
    assert_same_rows(
        read_parquet(spark, output_dir, PAYMENT_SCHEMA),
        run_sql(sql.PAYMENTS_DEDUP_STREAM, odd_dir),
    )


def test_digests_map_one_to_one_to_distinct_records(spark, tmp_path):
    string_rows = [
        {"id": "a,b", "name": "c"},
        {"id": "a", "name": "b,c"},
        {"id": "null"},
        {"id": ""},
        {"name": ""},
        {},
    ]
    amount_rows = [
        {"amount": value} for value in (0.0, 0.1, 0.1 + 2**-56, float("nan"))
    ]
    rows = [
        row | {"landed_at": "2024-03-01"}
        for row in (*string_rows, *amount_rows, {"amount": -0.0})
    ]
    output_dir = str(tmp_path / "silver")
    for part in (rows[:-1:2], rows):
        append_raw_file(tmp_path, "payments_raw", part)
        payments.stream_distinct(
            spark, table_path(str(tmp_path), "payments_raw"), output_dir
        ).awaitTermination()
    stored_df = spark.read.parquet(output_dir)
    assert (
        stored_df.count()
        == stored_df.select("digest").distinct().count()
        == len(string_rows) + len(amount_rows)
    )


def test_ledger_matches_loaded_rows(spark, run_in_parts, odd_dir):
    output_dir = run_in_parts(partial(payments.stream_files, spark), "landing_objects")
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/ledger"),
        run_sql(sql.PAYMENTS_LOAD_LEDGER_STREAM, odd_dir),
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/payments"),
        run_sql(PAYMENTS_CSV_INGEST, odd_dir),
    )


def test_files_on_disk_load_exactly_once_after_crash_between_data_and_ledger_writes(
    spark, odd_dir, tmp_path
):
    landing_dir = write_files(tmp_path / "landing", odd_rows.LANDED_FILES)
    output_dir = str(tmp_path / "bronze")
    with crash_in(payments, "ledger_entries", call=2):
        payments.stream_files(
            spark, landing_dir, output_dir, TriggerConfig(max_files=8)
        ).awaitTermination()
    payments.stream_files(
        spark, landing_dir, output_dir, TriggerConfig(max_files=8)
    ).awaitTermination()
    loaded_df = spark.read.parquet(f"{output_dir}/payments")
    assert_same_rows(loaded_df, run_sql(PAYMENTS_CSV_INGEST, odd_dir))
    assert (
        spark.read.parquet(f"{output_dir}/ledger").agg(F.sum("n_accepted")).first()[0]
        == loaded_df.count()
    )


def test_snapshots_are_appended_exactly_once(spark, run_in_parts, odd_dir):
    output_dir = run_in_parts(
        partial(stations.stream_history, spark), "station_responses"
    )
    history_df = read_parquet(
        spark, output_dir, f"response_id bigint, {HISTORY_SCHEMA}"
    )
    assert_same_rows(history_df, run_sql(sql.STATION_STATUS_STREAM, odd_dir))


def test_running_stream_ingests_json_files_on_arrival(spark, tmp_path):
    # The first snapshot is intentionally malformed JSON.
    snapshots_dir = write_files(tmp_path / "snapshots", {"0.json": '{"data": '})
    history_dir = str(tmp_path / "history")
    query = stations.stream_history(
        spark, snapshots_dir, history_dir, pace=TriggerConfig("100 milliseconds")
    )
    try:
        for n in (1, 2):
            staged_file = (
                Path(write_files(tmp_path, {"draft": make_snapshot(station(n))}))
                / "draft"
            )
            staged_file.rename(tmp_path / f"snapshots/{n}.json")
            query.processAllAvailable()
            query.processAllAvailable()
            assert read_history(spark, history_dir).count() == n
    finally:
        query.stop()


def test_older_report_does_not_overwrite_newer_report(spark, run_in_parts, odd_dir):
    output_dir = run_in_parts(
        partial(stations.stream_latest_status, spark), "station_responses"
    )
    latest_df = stations.latest_status_table(spark, output_dir).read()
    assert_same_rows(latest_df, run_sql(sql.STATION_LATEST_STATUS_STREAM, odd_dir))


def test_hourly_availability_is_aggregated_across_batches(spark, run_in_parts, odd_dir):
    output_dir = run_in_parts(
        partial(stations.stream_hourly_availability, spark), "station_responses"
    )
    hourly_df = stations.read_hourly_availability(spark, output_dir)
    assert_same_rows(
        hourly_df, run_sql(sql.STATION_HOURLY_AVAILABILITY_STREAM, odd_dir)
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_sessions_are_merged_across_batches(spark, run_in_parts, odd_dir, in_order):
    output_dir = run_in_parts(
        partial(stations.stream_sessions, spark), "station_responses", in_order=in_order
    )
    assert_same_rows(
        stations.session_table(spark, output_dir).read(),
        run_sql(sql.STATION_REPORT_SESSIONS_STREAM, odd_dir),
    )
