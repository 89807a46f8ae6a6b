"""Test helpers for building raw tables and comparing results."""

import itertools
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright.sources.tables import SCHEMAS, table_path


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw Arrow table from dicts. Missing columns are null; timestamps and decimals may be strings."""
    columns_ddl = (
        SCHEMAS[name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<string>", "string[]")
        .replace(":", "")
    ).translate(str.maketrans("<>", "()"))
    schema = pa.table(
        duckdb.connect().execute(f"CREATE TABLE t ({columns_ddl})").table("t")
    ).schema
    rows = list(rows)
    return pa.table(
        [
            pa.array([row.get(field.name) for row in rows]).cast(field.type)
            for field in schema
        ],
        schema,
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to ``folder``. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def append_raw_file(folder: Path, name: str, rows: Iterable[Mapping]) -> str:
    """Append a Parquet file to the directory of raw table ``name`` under ``folder`` and return the table path."""
    table_dir = Path(table_path(str(folder), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def make_raw_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(column_fn(df["text"])).toArrow().column(0).to_pylist()


@contextmanager
def crash_in(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Simulate an application crash on the ``call``-th invocation of a function and assert that the block raises."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise OSError("simulated crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return pa.table(connection.sql(sql))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples. Quarantined JSON records are normalized so they compare by value."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            [
                json.dumps(json.loads(text, parse_int=float), sort_keys=True)
                for text in column.to_pylist()
            ]
            if name == "record_json"
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    rounded_keys = [
        f"{value:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return [value is not None for value in row], exact_keys, rounded_keys


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema, strict=True):
        assert left.type.id == right.type.id and (
            pa.types.is_nested(left.type) or left.type == right.type
        ), left
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert all(map(_values_match, left, right)), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def _squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to the centroid of each non-empty cluster."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def assert_good_clusters(points: list, labels: list[int], k: int) -> None:
    """Assert that the labels form a reasonable k-means clustering.

    No cluster may be empty, at least 95% of points must be assigned to their nearest centroid, and the inertia
    must be at most 1.5 times that of each of ten baseline k-means fits.
    """
    assert set(labels) == set(range(min(k, len(set(map(tuple, points))))))
    if not points:
        return
    points = np.array(points)
    labels = np.array(labels)
    distances = _squared_distances(points, labels)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    for seed in range(10):
        initial_centroids = np.random.default_rng(seed).permutation(
            np.unique(points, axis=0)
        )[:k]
        baseline_distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(50):
            baseline_distances = _squared_distances(
                points, baseline_distances.argmin(axis=1)
            )
        assert (
            assigned_distances.sum()
            <= 1.5 * baseline_distances.min(axis=1).sum() + 1e-12
        )


def data_files(folder: Path | str) -> set[Path]:
    """Return the relative paths of the Parquet files under ``folder``, excluding those hidden from readers."""
    root = Path(folder)
    files = (path.relative_to(root) for path in root.rglob("*.parquet"))
    return {
        path
        for path in files
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Map each file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
