"""Test the payment jobs end to end, from files on disk to tables. All merchants and malformed lines are synthetic."""

import json
import math
import random
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from lakewright.errors import RejectedInputError, TableMismatchError
from lakewright.plans.payments import loading, publishing, queries, reports, summary
from lakewright.plans.payments.cleaning import PAYMENT_COLUMNS
from lakewright.plans.payments.sql import PAYMENTS_CSV_QUARANTINE, PAYMENTS_SUMMARY
from lakewright.sources import catalog
from lakewright.sources.files import Folder
from lakewright.sources.tables import read_table, table_path
from lakewright.workspace import scratch_schema
from tests import odd_rows
from tests.odd_rows import HEADER, payment
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    crash_in,
    data_files,
    append_raw_file,
    make_raw_df,
    records,
    run_sql,
    to_sorted_tuples,
    write_files,
)

PAYMENTS_CSV = f"""{HEADER}
t1,Alfa,c1,10.00,paid,2024-03-01,2024-03-02
t2,Alfa,c1,,0xFFFF,2024-03-01,
,Alfa,c1,20.00, ,2024-03-01,
t4,Alfa,c1,5.00,0xffff,20240301,
t5,,c1,7.00,paid,2024-03-01,2024-03-01
t6,Beta,c2,1.50,NA,2024-03-02,never
t6,Beta,c2,2.50,,2024-03-02,
,Beta,c2,9.00,voided,2024-03-03,
t9,Beta,c2,4.00,paid,2024-02-30,
"""

# The mean includes payments with a null id, while the count excludes them.
EXPECTED_SUMMARY = [
    ("Alfa", datetime(2024, 3, 1), 30.0, 2, 10.0),
    ("Beta", datetime(2024, 3, 2), 4.0, 2, 2.0),
    ("Beta", datetime(2024, 3, 3), 9.0, 0, 9.0),
]

BAD_LINE = "t10,Beta,c2,twelve,paid,2024-03-02,"


@pytest.fixture
def table() -> str:
    return f"{scratch_schema('test')}.payments"


@pytest.fixture(scope="module")
def many_payments() -> list[dict]:
    """Return the edge-case payments plus enough regular ones to force sketch compression."""
    rng = random.Random(2)
    regular_payments = [
        payment(
            str(rng.randrange(40_000)),
            rng.choice(["Hot", "Hot", f"M{rng.randrange(30)}"]),
            round(rng.lognormvariate(4, 1), 2),
            "2024-01-01",
            landed_at=f"2024-0{rng.randint(1, 3)}-15",
        )
        for _ in range(60_000)
    ]
    return regular_payments + odd_rows.PAYMENTS


def test_publishes_landing_files_as_sql_table(spark, tmp_path, table):
    landing_dir = write_files(
        tmp_path / "landing",
        {"data/march.csv": PAYMENTS_CSV + BAD_LINE, "exports/other.csv": PAYMENTS_CSV},
    )
    result = publishing.publish_summary(
        spark, landing_dir, str(tmp_path / "out"), table
    )
    assert (
        to_sorted_tuples(result.summary)
        == to_sorted_tuples(spark.sql(f"SELECT * FROM {table}"))
        == EXPECTED_SUMMARY
    )
    assert to_sorted_tuples(result.rejected_lines) == [
        ("data/march.csv", "bad_amount", BAD_LINE)
    ]

    raw_profile = result.before_cleaning
    cleaned_profile = result.after_cleaning
    assert {column.n_rows for column in raw_profile + cleaned_profile} == {9}
    assert [column.n_null for column in raw_profile] == [2, 1, 0, 1, 2, 0, 6]
    assert [column.n_null for column in cleaned_profile] == [2, 1, 0, 0, 0, 2, 7]
    assert [
        (old.data_type, new.data_type)
        for old, new in zip(raw_profile, cleaned_profile, strict=True)
    ][3:6] == [
        ("double", "double"),
        ("string", "string"),
        ("string", "timestamp"),
    ]


def test_publish_quarantines_rejected_lines_including_duplicates(
    spark, odd_dir, tmp_path, table
):
    result = publishing.publish_summary(
        spark, table_path(odd_dir, "landing_objects"), str(tmp_path), table
    )
    assert_same_rows(result.rejected_lines, run_sql(PAYMENTS_CSV_QUARANTINE, odd_dir))


def test_publish_is_idempotent_after_crash(spark, tmp_path, table):
    landing_dir = write_files(tmp_path / "landing", {"data/march.csv": PAYMENTS_CSV})
    with crash_in(catalog, "declare_table"):
        publishing.publish_summary(spark, landing_dir, str(tmp_path / "out"), table)
    for _ in range(2):
        publishing.publish_summary(spark, landing_dir, str(tmp_path / "out"), table)
        assert to_sorted_tuples(spark.table(table)) == EXPECTED_SUMMARY


def test_strict_mode_fails_before_modifying_table(spark, tmp_path, table):
    landing_dir = write_files(tmp_path / "landing", {"data/march.csv": PAYMENTS_CSV})
    publishing.publish_summary(
        spark, landing_dir, str(tmp_path / "out"), table, strict=True
    )
    write_files(tmp_path / "landing", {"data/april.csv": PAYMENTS_CSV + BAD_LINE})
    with pytest.raises(RejectedInputError, match="1 payment lines"):
        publishing.publish_summary(
            spark, landing_dir, str(tmp_path / "out"), table, strict=True
        )
    assert to_sorted_tuples(spark.table(table)) == EXPECTED_SUMMARY
    assert pq.read_table(tmp_path / "out/quarantine")["line"].to_pylist() == [BAD_LINE]


def test_detail_and_summary_can_share_output_dir_but_not_table(
    spark, tmp_path, table, odd_dir
):
    landing_dir = write_files(tmp_path / "landing", {"data/march.csv": PAYMENTS_CSV})
    output_dir = str(tmp_path / "out")
    raw_df = read_table(spark, odd_dir, "payments_raw")
    publishing.publish_summary(spark, landing_dir, output_dir, table)
    with pytest.raises(TableMismatchError):
        publishing.publish_detail(raw_df, output_dir, table)
    assert publishing.publish_detail(
        raw_df, output_dir, f"{table}_detail"
    ).count() == len(odd_rows.PAYMENTS)
    assert to_sorted_tuples(spark.table(table)) == EXPECTED_SUMMARY


def test_export_writes_json_lines_with_all_columns(spark, tmp_path):
    raw_rows = [
        payment(None, 'Ñ "q"', 522.81 / 11, "2024-3-1"),
        payment("t", None, math.inf, "never", status=None),
    ]
    publishing.export_json(make_raw_df(spark, "payments_raw", raw_rows), str(tmp_path))
    lines = [
        line
        for file in tmp_path.glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert {tuple(json.loads(line)) for line in lines} == {PAYMENT_COLUMNS}
    assert {tuple(json.loads(line).values()) for line in lines} == {
        (None, 'Ñ "q"', "c1", 47.5281818182, "paid", "2024-03-01T00:00:00.000", None),
        ("t", None, "c1", None, "desconocido", None, None),
    }


def test_unreadable_json_files_are_reported(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", odd_rows.LANDED_FILES)
    result = loading.load_json_records(spark, landing_dir, str(tmp_path / "out"))
    unreadable_names = ("cut", "mixed", "object", "trailing")
    assert to_sorted_tuples(result.unreadable_files) == [
        (f"records/{name}.json",) for name in unreadable_names
    ]
    assert result.payments.count() == 5


def test_write_ordered_sorts_rows_globally_in_filename_order(
    spark, as_if_large, sample_dir, tmp_path
):
    summary.write_ordered(queries.payments_summary(spark, sample_dir), str(tmp_path))
    files = sorted(data_files(tmp_path))
    rows = [row for file in files for row in pq.read_table(tmp_path / file).to_pylist()]
    assert len(files) > 4
    assert rows == sorted(rows, key=lambda row: (row["name"], row["created_at"]))
    assert [row["row_index"] for row in rows] == list(range(len(rows)))


def test_update_summary_rewrites_only_affected_months_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    raw_df = read_table(spark, odd_dir, "payments_raw")
    summary_dir = str(tmp_path)
    assert summary.update_summary(raw_df, summary_dir, until="2024-07-01")
    old_partitions = summary.totals_table(spark, summary_dir).version().folders
    with crash_in(Folder, "create_text"):
        summary.update_summary(raw_df, summary_dir)
    assert summary.update_summary(raw_df, summary_dir)
    new_partitions = summary.totals_table(spark, summary_dir).version().folders
    assert [
        month
        for month in new_partitions
        if new_partitions[month] != old_partitions[month]
    ] == ["2024-03-01"]
    assert_same_rows(
        summary.read_summary(spark, summary_dir), run_sql(PAYMENTS_SUMMARY, odd_dir)
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert not summary.update_summary(raw_df, summary_dir)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_update_summary_includes_late_arriving_files(spark, tmp_path):
    for landed_at in ("2024-03-09", "2024-03-02"):
        append_raw_file(
            tmp_path,
            "payments_raw",
            [payment("t1", "Alfa", 5.0, "2024-03-01", landed_at=landed_at)],
        )
        assert summary.update_summary(
            read_table(spark, str(tmp_path), "payments_raw"), str(tmp_path / "totals")
        )
    assert to_sorted_tuples(
        summary.read_summary(spark, str(tmp_path / "totals")).select("total_amount")
    ) == [(10.0,)]


def test_approximate_quantiles_are_within_rank_error_bound(spark, many_payments):
    amounts = defaultdict(list)
    for row in many_payments:
        if row["amount"] is not None and math.isfinite(row["amount"]):
            amounts["all", None].append(row["amount"])
            amounts["merchant", row["name"]].append(row["amount"])
    del amounts["merchant", None]

    actual = records(
        reports.estimate_quantiles(make_raw_df(spark, "payments_raw", many_payments))
    )
    assert sorted(row["n_values"] for row in actual) == sorted(
        map(len, amounts.values())
    )
    for row in actual:
        values = amounts[row["scope"], row["name"]]
        for column, probability in reports.ESTIMATED_QUANTILES.items():
            assert min(values) <= row[column] <= max(values)
            assert (
                sum(value < row[column] for value in values)
                <= (probability + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= row[column] for value in values)
                >= (probability - 0.001) * len(values) - 1
            )


def test_estimates_distinct_ids_from_compact_stored_sketches(
    spark, many_payments, tmp_path
):
    ids_by_group = defaultdict(list)
    for row in many_payments:
        for period in (row["landed_at"][:7], "all") if row["name"] is not None else ():
            ids_by_group[row["name"], period] += (
                [] if row["id"] is None else [row["id"]]
            )

    reports.store_id_sketches(
        make_raw_df(spark, "payments_raw", many_payments), str(tmp_path)
    )
    assert max(map(len, pq.read_table(tmp_path)["sketch"].to_pylist())) < 17_000
    actual = to_sorted_tuples(
        reports.estimate_distinct_ids(spark.read.parquet(str(tmp_path)))
    )
    assert [row[:3] for row in actual] == sorted(
        (*group, len(ids)) for group, ids in ids_by_group.items()
    )
    for name, period, _, estimate in actual:
        assert estimate == pytest.approx(len(set(ids_by_group[name, period])), rel=0.05)
