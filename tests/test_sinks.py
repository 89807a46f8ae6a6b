"""Tests for folder and table sinks: the state visible to readers after successful, failed and repeated writes."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, when, xxhash64

from lakewright import workspace
from lakewright.errors import TableMismatchError
from lakewright.sources import catalog, sinks
from lakewright.sources.files import Folder
from lakewright.sources.versioned import KeyedTable, PartitionedTable
from tests.support import (
    get_file_mtimes,
    crash_in,
    data_files,
    final_plan,
    to_sorted_tuples,
)


@pytest.fixture
def rows(spark):
    return spark.range(0, 30, 1, 3).withColumn("day", (col("id") % 3).cast("int"))


def count_files_per_folder(folder: Path) -> dict[str, int]:
    names = [str(path.parent) for path in data_files(folder)]
    return {name: names.count(name) for name in names}


def test_replace_parquet_keeps_only_new_rows(rows, tmp_path):
    sinks.replace_parquet(rows, str(tmp_path), ["day"])
    assert to_sorted_tuples(
        sinks.replace_parquet(rows.filter("id = 4"), str(tmp_path), ["day"])
    ) == [(4, 1)]


@pytest.mark.parametrize("name", ["thesis.txt", "fecha_reporte=2024-03-01"])
def test_replace_parquet_rejects_folder_with_unrelated_files(rows, tmp_path, name):
    (tmp_path / name).touch()
    with pytest.raises(TableMismatchError):
        sinks.replace_parquet(rows, str(tmp_path))
    assert (tmp_path / name).exists()


def test_repartition_by_date_splits_only_oversized_partitions(
    spark, as_if_large, tmp_path
):
    day = date_from_unix_date(when(col("id") < 100, col("id") % 2))
    df = spark.range(0, 900, 1, 4).withColumn("day", day)
    sinks.append_parquet(
        sinks.repartition_by_date(df, "day", 900, rows_per_file=100),
        str(tmp_path),
        ["day"],
    )
    counts = count_files_per_folder(tmp_path)
    assert counts.pop("day=__HIVE_DEFAULT_PARTITION__") > 2
    assert counts == {"day=1970-01-01": 1, "day=1970-01-02": 1}
    assert spark.read.parquet(str(tmp_path)).count() == 900


def test_repartition_by_date_does_not_split_partitions_by_default(
    spark, as_if_large, tmp_path
):
    df = spark.range(0, 900, 1, 4).withColumn("day", date_from_unix_date(lit(0)))
    sinks.append_parquet(
        sinks.repartition_by_date(df, "day", n_rows=10**12), str(tmp_path), ["day"]
    )
    assert count_files_per_folder(tmp_path) == {"day=1970-01-01": 1}


@pytest.mark.parametrize("run_id", [None, "tuesday"])
def test_failed_append_is_rolled_back(spark, rows, tmp_path, run_id):
    sinks.append_parquet(rows, str(tmp_path), ["day"])
    mtimes_before = get_file_mtimes(tmp_path)
    with crash_in(Folder, "move", call=4):
        sinks.append_parquet(rows, str(tmp_path), ["day"], run_id)
    assert get_file_mtimes(tmp_path) == mtimes_before
    sinks.append_parquet(rows, str(tmp_path), ["day"], run_id)
    assert spark.read.parquet(str(tmp_path)).count() == 60


def test_partial_append_with_run_id_is_completed_idempotently(
    spark, rows, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, crash_in(Folder, "move", call=4):
        patch.setattr(Folder, "discard", lambda *args, **kwargs: None)
        sinks.append_parquet(rows, str(tmp_path), ["day"], "tuesday")
    for _ in range(2):
        sinks.append_parquet(rows, str(tmp_path), ["day"], "tuesday")
        assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == to_sorted_tuples(
            rows
        )


def test_partial_append_without_run_id_is_rolled_back_by_next_append(
    spark, rows, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, crash_in(Folder, "move", call=4):
        patch.setattr(Folder, "discard", lambda *args, **kwargs: None)
        sinks.append_parquet(rows, str(tmp_path), ["day"])
    assert len(data_files(tmp_path)) == 2
    for n_runs in (1, 2):
        sinks.append_parquet(rows, str(tmp_path), ["day"])
        assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == sorted(
            to_sorted_tuples(rows) * n_runs
        )


def test_append_new_rows_deduplicates_with_null_and_nan_safe_equality(spark, tmp_path):
    schema = "x double, at timestamp_ntz"
    timestamp = datetime(2024, 3, 1)
    first_batch = [
        (1.0, timestamp),
        (1.0, timestamp),
        (None, None),
        (float("nan"), timestamp),
    ]
    for batch in (
        first_batch,
        first_batch,
        [*first_batch, (None, timestamp), (float("nan"), None)],
        [],
    ):
        sinks.append_new_rows(
            spark.createDataFrame(batch, schema), str(tmp_path), ["x", "at"], col("at")
        )
    stored_df = sinks.read_parquet(spark, str(tmp_path), schema)
    assert stored_df.count() == stored_df.distinct().count() == 5


def test_overwrite_partitions_replaces_or_clears_only_listed_partitions(
    spark, rows, tmp_path
):
    sinks.append_parquet(rows, str(tmp_path), ["day"])
    mtimes_before = get_file_mtimes(tmp_path / "day=0")
    sinks.overwrite_partitions(
        rows.filter("id = 4"), str(tmp_path), "day", ["1", "2", "3"]
    )
    assert get_file_mtimes(tmp_path / "day=0") == mtimes_before
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == to_sorted_tuples(
        rows.filter("day = 0 OR id = 4")
    )


def test_publish_table_rejects_schema_or_location_mismatch(spark, rows, tmp_path):
    table = f"{workspace.scratch_schema('test')}.numbers"
    folder = tmp_path / "it's here"
    catalog.publish_table(rows, str(folder), table)
    with pytest.raises(TableMismatchError):
        catalog.publish_table(
            rows.withColumn("day", col("day").cast("bigint")), str(folder), table
        )
    with pytest.raises(TableMismatchError):
        catalog.publish_table(rows, str(tmp_path / "elsewhere"), table)
    assert to_sorted_tuples(spark.table(table)) == to_sorted_tuples(rows)
    assert (
        catalog.publish_table(rows.limit(2), str(folder), table).count()
        == spark.table(table).count()
        == 2
    )


def test_republishing_table_drops_stale_partitions(spark, rows, tmp_path):
    table = f"{workspace.scratch_schema('test')}.numbers"
    for df in (rows.filter("day < 2"), rows.filter("day > 0")):
        assert to_sorted_tuples(
            catalog.publish_table(df, str(tmp_path), table, "day")
        ) == to_sorted_tuples(df)
    assert to_sorted_tuples(spark.sql(f"SHOW PARTITIONS {table}")) == [
        ("day=1",),
        ("day=2",),
    ]


def test_merge_rewrites_only_affected_partitions(spark, rows, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, day int", col("day"))
    first_version = table.commit(rows)
    snapshot_df = table.read()
    updates_df = spark.createDataFrame([(100, 1), (101, None)], table.schema)
    with crash_in(Folder, "create_text"):
        table.merge(updates_df, lambda df: df)
    assert table.version() == first_version

    second_version = table.merge(updates_df, lambda df: df, {"loaded": "more"})
    assert {
        partition
        for partition, folder in second_version.folders.items()
        if first_version.folders.get(partition) != folder
    } == {"1", "none"}
    assert (table.read().count(), snapshot_df.count(), second_version.n_written) == (
        32,
        30,
        12,
    )
    assert table.version().progress == {"loaded": "more"}
    assert len(table.unused_folders()) == 1
    with pytest.raises(ValueError, match="outside"):
        table.commit(updates_df, replacing=["none"], progress={"loaded": "yet more"})


def test_writer_deletes_only_its_own_superseded_folders(spark, rows, tmp_path):
    PartitionedTable(spark, str(tmp_path), "id bigint, day int").commit(rows)
    table = PartitionedTable(spark, str(tmp_path), "id bigint, day int")
    for _ in range(4):
        table.commit(rows)
        table.release_superseded(n_kept=2)
    assert sorted(int(path.name[:8]) for path in (tmp_path / "data").iterdir()) == [
        1,
        4,
        5,
    ]
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(rows)


def test_view_switches_between_versions_atomically(spark, rows, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, day int", col("day"))
    view = f"{workspace.scratch_schema('test')}.numbers"
    assert (table.show_as(view).dtypes, spark.table(view).count()) == (rows.dtypes, 0)
    table.commit(rows)
    table.show_as(view)
    table.commit(rows.filter("id = 4"), replacing=["1", "2"])
    assert to_sorted_tuples(spark.table(view)) == to_sorted_tuples(rows)
    assert to_sorted_tuples(table.show_as(view)) == to_sorted_tuples(
        rows.filter("day = 0 OR id = 4")
    )


def make_keyed_table(spark, folder: Path) -> KeyedTable:
    table = KeyedTable(
        spark, str(folder), "id bigint, seq int, value bigint", ["id"], ["seq"]
    )
    table.upsert(
        spark.range(5_000).select(
            "id", lit(5).alias("seq"), xxhash64("id").alias("value")
        )
    )
    return table


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_upsert_writes_only_incoming_rows_and_ignores_stale_updates(
    spark, settings, tmp_path, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    table = make_keyed_table(spark, tmp_path)
    updates = [(1, 6, 10), (1, 7, 11), (2, 4, 12), (3, None, 13), (-1, None, 14)]
    assert table.upsert(spark.createDataFrame(updates, table.schema)).n_written == 4
    assert set(to_sorted_tuples(table.read().filter("id < 4").drop("value"))) == {
        (-1, None),
        (0, 5),
        (1, 7),
        (2, 5),
        (3, 5),
    }
    assert set(to_sorted_tuples(table.last_changes().drop("value"))) == {
        (-1, None, 1),
        (1, 5, -1),
        (1, 7, 1),
    }
    assert ("LeftAnti" in final_plan(table.read())) == (broadcast_limit != "-1")


def test_small_upserts_avoid_shuffling_existing_rows_even_above_broadcast_threshold(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    table = make_keyed_table(spark, tmp_path)
    expected = {
        key: (key, seq, value) for key, seq, value in to_sorted_tuples(table.read())
    }
    for batch in (
        [(0, 4, 0), (1, 7, 1), expected[2]],
        [(1, 6, 0), (3, None, 0), (-1, None, 2)],
    ):
        table.upsert(spark.createDataFrame(batch, table.schema))
    expected |= {1: (1, 7, 1), -1: (-1, None, 2)}
    assert sorted(to_sorted_tuples(table.read())) == sorted(expected.values())
    plan = final_plan(table.read())
    assert "LeftAnti" in plan
    assert "SortMergeJoin" not in plan + final_plan(table.last_changes())
    reusable_df = table.read(repeatedly=True)
    assert sorted(to_sorted_tuples(reusable_df)) == sorted(expected.values())
    assert final_plan(reusable_df).count(
        "FileScan"
    ) == 3 and "Aggregate" not in final_plan(reusable_df)


def test_last_changes_prunes_files_by_key_range(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "RANGED_FROM_BYTES", 0)
    table = make_keyed_table(spark, tmp_path)
    base_files = set(table.read().inputFiles())
    table.upsert(
        spark.createDataFrame(
            [(key, 6, 0) for key in (-1, 0, 2_800, 4_999, 9_000)], table.schema
        )
    )
    changes_df = table.last_changes()
    assert (len(base_files), len(base_files & set(changes_df.inputFiles()))) == (8, 3)
    assert to_sorted_tuples(changes_df.filter("weight < 0").select("id")) == [
        (0,),
        (2_800,),
        (4_999,),
    ]
    assert to_sorted_tuples(table.read().groupBy("seq").count()) == [(5, 4_997), (6, 5)]


def test_compaction_triggers_on_batch_count_or_size_and_preserves_rows(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.MAX_BATCHES, batch_counts = 3, []
    for seq, n_rows in [(6, 1), (7, 1), (8, 1), (7, 4_000)]:
        batch_df = spark.range(n_rows).select(
            "id", lit(seq).alias("seq"), xxhash64("id").alias("value")
        )
        table.upsert(batch_df, {"seq": seq})
        table.compact()
        batch_counts.append(len(table.version().folders))
    assert batch_counts == [2, 3, 2, 1]
    assert table.version().progress == {"seq": 7}
    assert to_sorted_tuples(table.read().groupBy("seq").count()) == [
        (5, 1_000),
        (7, 3_999),
        (8, 1),
    ]


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("versions/1.json", "año")
    with pytest.raises(FileExistsError):
        folder.create_text("versions/1.json", "other")
    assert folder.read_text("versions/1.json") == "año"


def test_intermediate_results_are_materialized_in_shared_folder(spark, rows):
    shared_path = Folder(spark, workspace.shared_folder(spark)).qualified()
    with workspace.materialized(rows) as materialized_df:
        files = [Folder(spark, name) for name in materialized_df.inputFiles()]
        assert to_sorted_tuples(materialized_df) == to_sorted_tuples(rows)
        assert files and all(file.qualified().startswith(shared_path) for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_scope_cleans_up_only_its_own_results_across_threads(spark, rows):
    def materialize_to_file(materialize_fn=workspace.materialize) -> Folder:
        return Folder(spark, materialize_fn(rows).inputFiles()[0])

    preexisting_file = materialize_to_file()
    with workspace.scratch_scope(spark) as retain_beyond_outer:
        with workspace.scratch_scope(spark) as retain_beyond_inner:
            inner_files = workspace.run_concurrently(
                spark, materialize_to_file, materialize_to_file
            )
            outer_file = materialize_to_file(retain_beyond_inner)
        assert outer_file.exists() and not any(file.exists() for file in inner_files)
        retained_file = materialize_to_file(retain_beyond_outer)
    assert [
        file.exists() for file in (preexisting_file, retained_file, outer_file)
    ] == [True, True, False]


def test_scratch_scope_cleans_up_and_exits_on_failure(spark, rows):
    with pytest.raises(OSError, match="simulated"), workspace.scratch_scope(spark):
        file = Folder(spark, workspace.materialize(rows).inputFiles()[0])
        raise OSError("simulated crash")
    assert not file.exists()
    assert to_sorted_tuples(workspace.materialize(rows)) == to_sorted_tuples(rows)


def test_table_sees_versions_committed_by_another_instance(spark, rows, tmp_path):
    writer, reader = (
        KeyedTable(spark, str(tmp_path), "id bigint, day int", ["id"], ["day"])
        for _ in range(2)
    )
    for n_upserts in (0, 1, 3):
        for _ in range(n_upserts):
            writer.upsert(rows)
        assert reader.version() == writer.version()
    assert reader.version().number == 4


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    assert Folder(spark, str(tmp_path)).names() == []
    names = ["100% a, b", "line\nbreak", "part=2024-03-01"]
    for name in names:
        (tmp_path / name).touch()
    assert Folder(spark, str(tmp_path)).names() == names


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
