"""Tests for station history file layout and write guarantees. All snapshots, valid or malformed, are synthetic."""

from collections import Counter
from datetime import date

import pytest

from lakewright.errors import RejectedInputError
from lakewright.plans.stations import history as station_history
from lakewright.plans.stations.feed import validate_records, read_snapshots
from lakewright.plans.stations.history import (
    backfill,
    compact_history,
    load_snapshots,
    read_history,
)
from lakewright.plans.stations.queries import station_usage_clusters
from lakewright.plans.stations.sql import FILL_PROFILES
from lakewright.sources.files import Folder
from lakewright.workspace import scratch_schema
from tests.odd_rows import ABSENT, make_snapshot, station
from tests.support import (
    get_file_mtimes,
    assert_good_clusters,
    crash_in,
    data_files,
    final_plan,
    records,
    run_sql,
    to_sorted_tuples,
    write_files,
)

NULL_DATE_PARTITION = "fecha_reporte=__HIVE_DEFAULT_PARTITION__"

SNAPSHOTS = {
    "a.json": make_snapshot(
        station(1, "2024-01-01 00:00:00"), station(2, last_reported=1704067200000)
    ),
    "later/b.json": make_snapshot(
        station(1, "2023-12-31 23:59:59"), station(3, docks=ABSENT)
    ).replace(", ", ",\n"),
    "later/c.json": make_snapshot(
        station(4, "2024-01-01 12:00:00"), station(5, bikes=None)
    ),
    "later/cut.json": make_snapshot(station(6))[:-3],
}


@pytest.fixture
def snapshots(tmp_path) -> str:
    return write_files(tmp_path / "snapshots", SNAPSHOTS)


@pytest.fixture
def history(tmp_path) -> str:
    return str(tmp_path / "history")


def count_files_per_date(folder: str) -> Counter:
    return Counter(path.parent.name for path in data_files(folder))


def test_load_snapshots_writes_typed_rows_and_quarantines_invalid_records(
    spark, snapshots, history
):
    assert set(to_sorted_tuples(load_snapshots(spark, snapshots, history))) == {
        (1, 4, 10, 17, True, False, "2024-01-01 00:00:00", date(2024, 1, 1)),
        (1, 4, 10, 17, True, False, "2023-12-31 23:59:59", date(2023, 12, 31)),
        (2, 4, 10, 17, True, False, None, None),
        (4, 4, 10, 17, True, False, "2024-01-01 12:00:00", date(2024, 1, 1)),
    }
    quarantine_df = spark.read.parquet(station_history.quarantine_folder(history))
    assert to_sorted_tuples(quarantine_df.select("verdict", "field_name")) == [
        ("dropped", "num_docks_available"),
        ("rejected", "num_bikes_available"),
    ]


def test_new_session_accepts_duplicate_json_keys_and_quarantines_numbers_verbatim(
    spark, tmp_path
):
    body = make_snapshot(station(1), station(2, bikes=7, note="1e400 -"))
    body = body.replace('"is_renting"', '"is_renting": 0, "is_renting"').replace(
        ": 7,", ": 1e400,"
    )
    snapshot_dir = write_files(
        tmp_path,
        {"a.json": body, "forged.json": make_snapshot(station(3)) + '],"x":[1'},
    )
    malformed_row, valid_row, rejected_row = records(
        validate_records(read_snapshots(spark.newSession(), snapshot_dir)).orderBy(
            "ordinal"
        )
    )
    assert (
        malformed_row["envelope"],
        valid_row["verdict"],
        rejected_row["verdict"],
    ) == ("bad_json", "kept", "rejected")
    assert (
        '"note":"1e400 -","num_bikes_available":1e400,"num_bikes_disabled":1,'
        in rejected_row["record_json"]
    )


def test_time_zone_determines_report_date(spark, snapshots, history):
    df = load_snapshots(spark, snapshots, history, "Asia/Tokyo").filter(
        "station_id = 1"
    )
    assert to_sorted_tuples(df.select("last_reported_at", "fecha_reporte")) == [
        ("2024-01-01 08:59:59", date(2024, 1, 1)),
        ("2024-01-01 09:00:00", date(2024, 1, 1)),
    ]


def test_each_successful_run_appends_one_file_per_date(
    spark, as_if_large, snapshots, history
):
    load_snapshots(spark, snapshots, history)
    first_run_mtimes = get_file_mtimes(history)
    with crash_in(Folder, "move", call=4):
        load_snapshots(spark, snapshots, history)
    assert get_file_mtimes(history) == first_run_mtimes

    assert load_snapshots(spark, snapshots, history).count() == 8
    assert count_files_per_date(history) == {
        "fecha_reporte=2023-12-31": 2,
        "fecha_reporte=2024-01-01": 2,
        NULL_DATE_PARTITION: 2,
    }
    assert first_run_mtimes.items() <= get_file_mtimes(history).items()


def test_load_is_idempotent_per_run_id(spark, snapshots, history):
    assert [
        load_snapshots(spark, snapshots, history, run_id=run_id).count()
        for run_id in ("a", "a", "b")
    ] == [4, 4, 8]


def test_empty_load_leaves_target_untouched(spark, tmp_path, history):
    empty_snapshots_dir = write_files(
        tmp_path / "snapshots",
        {"a.json": "{}", "b.json": '{"data": {}}', "c.json": make_snapshot()},
    )
    assert load_snapshots(spark, empty_snapshots_dir, history).isEmpty()
    assert [path.name for path in tmp_path.iterdir()] == ["snapshots"]


def test_strict_mode_fails_on_rejected_records_but_not_on_dropped_ones(
    spark, snapshots, history, tmp_path
):
    with pytest.raises(RejectedInputError):
        load_snapshots(spark, snapshots, history, strict=True)
    assert not get_file_mtimes(history)
    responses_df = read_snapshots(spark, snapshots)
    with pytest.raises(RejectedInputError):
        station_history.quarantine_records(
            responses_df, str(tmp_path / "quarantine"), strict=True
        )
    counts = station_history.append_responses(
        responses_df.filter("url != 'later/c.json'"), history, strict=True
    )
    assert counts == (3, 1, 0)


def test_published_table_picks_up_new_partitions_and_prunes_by_date(
    spark, snapshots, history
):
    table = f"{scratch_schema('test')}.history"
    station_history.publish_history(spark, history, table)
    assert spark.table(table).isEmpty()
    load_snapshots(spark, snapshots, history)
    station_history.publish_history(spark, history, table)
    single_day_df = spark.sql(
        f"SELECT station_id FROM {table} WHERE fecha_reporte = '2024-01-01'"
    )
    assert to_sorted_tuples(single_day_df) == [(1,), (4,)]
    assert "PartitionFilters: [isnotnull(fecha_reporte" in final_plan(single_day_df)


def test_backfill_is_idempotent_and_overwrites_only_its_date_range(
    spark, snapshots, history
):
    for _ in range(2):
        load_snapshots(spark, snapshots, history)
    out_of_range_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(history).items()
        if "2024-01-01" not in str(path)
    }
    for _ in range(2):
        backfill(
            read_snapshots(spark, snapshots),
            history,
            date(2024, 1, 1),
            date(2024, 1, 5),
        )
        counts = dict(
            to_sorted_tuples(
                read_history(spark, history).groupBy("fecha_reporte").count()
            )
        )
        assert counts == {None: 2, date(2023, 12, 31): 2, date(2024, 1, 1): 2}
        assert out_of_range_mtimes.items() <= get_file_mtimes(history).items()


def test_compaction_separates_undated_rows_and_leaves_history_unchanged(
    spark, snapshots, history, tmp_path
):
    for _ in range(2):
        history_df = load_snapshots(spark, snapshots, history)
    mtimes_before = get_file_mtimes(history)
    with pytest.raises(ValueError, match="does not hold it"):
        compact_history(history_df, str(tmp_path))
    reports_df = compact_history(history_df, str(tmp_path / "compact"))
    assert to_sorted_tuples(reports_df.select("station_id", "n_copies")) == [
        (1, 2),
        (1, 2),
        (4, 2),
    ]
    assert list(count_files_per_date(str(tmp_path / "compact/reports")).values()) == [
        1,
        1,
    ]
    assert spark.read.parquet(str(tmp_path / "compact/undated")).count() == 2
    assert get_file_mtimes(history) == mtimes_before


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_usage_cluster_quality_matches_independent_fits(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = to_sorted_tuples(station_usage_clusters(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (station_id, pytest.approx(profile))
        for station_id, profile in to_sorted_tuples(run_sql(FILL_PROFILES, data_dir))
    ]
    assert_good_clusters([row[1] for row in actual], [row[2] for row in actual], k=4)
