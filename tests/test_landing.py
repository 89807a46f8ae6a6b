"""Test that a landing zone gives the same results as a directory and as an archive, using synthetic files."""

import csv
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lakewright.errors import RejectedInputError
from lakewright.functions.delimited import MISSING_TOKENS
from lakewright.plans.landing import diagnosis
from lakewright.plans.landing.bronze import load_csv_files
from lakewright.plans.landing.queries import landing_csv_to_bronze, landing_schema_drift
from lakewright.plans.landing.sql import LANDING_PROFILE_REPORT, LANDING_SCHEMA_DRIFT
from lakewright.sources.landing import read_lines
from lakewright.sources.tables import table_path
from tests.odd_rows import LANDED_FILES
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    final_plan,
    records,
    run_sql,
    to_sorted_tuples,
    write_files,
    write_tables,
)


def test_lists_and_profiles_directory_without_modifying_it(spark, odd_dir, tmp_path):
    landing_dir = write_files(tmp_path / "landing zone", LANDED_FILES)
    mtimes_before = get_file_mtimes(landing_dir)
    profile = diagnosis.profile_landing_zone(spark, landing_dir)
    expected_sizes = {key: len(body.encode()) for key, body in LANDED_FILES.items()}
    assert (
        dict(to_sorted_tuples(profile.objects.select("object_key", "size_bytes")))
        == expected_sizes
    )
    assert_same_rows(profile.columns, run_sql(LANDING_PROFILE_REPORT, odd_dir))
    assert get_file_mtimes(landing_dir) == mtimes_before


def test_quartiles_are_interpolated(spark, tmp_path):
    (column,) = records(
        diagnosis.profile_landing_zone(
            spark, write_files(tmp_path, {"n.csv": "n\n4\n1\nNA\n3\n2\n"})
        ).columns
    )
    assert (column["inferred_type"], column["n_null"]) == ("double", 1)
    assert (column["q1"], column["median"], column["q3"]) == (1.75, 2.5, 3.25)


@pytest.mark.parametrize(
    ("whole_file_bytes", "split_bytes"), [(0, "64"), (100, "64"), (0, "1MB")]
)
def test_split_reads_match_archive_without_shuffle(
    spark, settings, odd_dir, tmp_path, whole_file_bytes, split_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    settings(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    is_csv = col("object_key").endswith(".csv")
    split_df = read_lines(
        spark, write_files(tmp_path, LANDED_FILES), is_csv, whole_file_bytes
    )
    archive_df = read_lines(spark, table_path(odd_dir, "landing_objects"), is_csv)
    assert_same_rows(split_df.drop("landed_at"), archive_df.drop("landed_at"))
    assert "ShuffleQueryStage" not in final_plan(split_df)


def test_tracks_schema_drift_in_bulk_upload(spark, as_if_large, tmp_path):
    bodies = ("a,b\n1,2\n", "b,a\n1,2\n", "a,c\nx,2\n")
    files = [
        {"object_key": f"x/{n}.csv", "landed_at": "2024-03-01", "body": bodies[n % 3]}
        for n in range(60)
    ]
    data_dir = write_tables(tmp_path, landing_objects=files)
    assert_same_rows(
        landing_schema_drift(spark, data_dir), run_sql(LANDING_SCHEMA_DRIFT, data_dir)
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1_000])
def test_read_lines_is_independent_of_file_size_and_name(
    spark, tmp_path, whole_file_bytes
):
    names = ("data/_b.csv", "_late/c.csv", "data/a.csv")
    landing_dir = write_files(tmp_path, dict.fromkeys(names, "a,b\r\n3\r\r\n1,2\r"))
    lines_df = read_lines(spark, landing_dir, lit(True), whole_file_bytes).select(
        "object_key", "line"
    )
    assert set(to_sorted_tuples(lines_df)) == {
        (name, line) for name in names for line in (None, "3\r", "1,2")
    }
    assert lines_df.count() == 9


def test_csv_load_preserves_quoted_newlines_and_malformed_record_text(spark, tmp_path):
    body = '\ufeffNA,"b\r\n"\r\n\n"x,""y""\n"z"",a"b\r\nNA\n""\n1,2,3\n\r\n\r,""""\n4,"open\n5,6\n'
    landing_dir = write_files(
        tmp_path / "landing", {"_a.csv": body, "empty.csv": "", "b.txt": "x"}
    )
    bronze_dir = tmp_path / "bronze"
    with pytest.raises(RejectedInputError):
        load_csv_files(spark, landing_dir, str(bronze_dir), strict=True)
    assert [path.name for path in bronze_dir.iterdir()] == ["quarantine"]
    bronze_df = load_csv_files(spark, landing_dir, str(bronze_dir)).orderBy("record_no")
    assert [
        (row["field_values"], row["problem"], row["text"]) for row in records(bronze_df)
    ] == [
        (["NA", "b\r\n"], None, None),
        (['x,"y"\nz""', 'a"b'], None, None),
        ([None, None], None, None),
        ([None, None], None, None),
        (None, "too_many_fields", "1,2,3"),
        (["\r", '"'], None, None),
        (None, "open_quote", '4,"open\n5,6\n'),
    ]


def test_sample_records_match_stdlib_csv_reader(spark, sample_dir, empty_dir):
    bronze_rows = map(dict.values, records(landing_csv_to_bronze(spark, sample_dir)))
    actual = {
        (key, record_no): (values, problem)
        for key, record_no, values, problem in bronze_rows
    }
    for file in pq.read_table(table_path(sample_dir, "landing_objects")).to_pylist():
        text = file["body"].removeprefix("\ufeff") * file["object_key"].endswith(".csv")
        rows = list(filter(None, csv.reader(io.StringIO(text, newline=""))))
        for record_no, fields in enumerate(rows):
            values = [
                None if record_no and field in MISSING_TOKENS else field
                for field in fields
            ]
            n_missing = len(rows[0]) - len(fields)
            expected = (
                (values + [None] * n_missing, None)
                if n_missing >= 0
                else (None, "too_many_fields")
            )
            assert actual.pop((file["object_key"], record_no)) == expected
    assert not actual
    assert landing_csv_to_bronze(spark, empty_dir).isEmpty()
