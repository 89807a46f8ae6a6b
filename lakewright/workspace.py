"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lakewright.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_own_folders: dict[str, str] = {}
_app_folders_lock = threading.Lock()
_scope: ContextVar["Scratch | None"] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to local disk."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakewright-"))
    return sc.getCheckpointDir()


def _app_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. It is deleted when the application exits."""
    shared_root = shared_folder(spark)
    with _app_folders_lock:
        if shared_root not in _own_folders:
            _own_folders[shared_root] = Folder(spark, shared_root).until_exit(
                "lakewright"
            )
        return _own_folders[shared_root]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder. It is deleted when the application exits."""
    return f"{_app_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def scratch_schema(label: str) -> str:
    """Return a unique SQL schema name for tables backed by scratch folders."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back.

    Like ``checkpoint()``, this truncates the lineage, but downstream steps also get column pruning and
    accurate size statistics for join planning. The files are kept until the innermost ``scratch_scope``
    exits, or until the application exits if there is no scope.
    """
    if scratch := _scope.get():
        return scratch.store(rows, label)
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, label))


class Scratch:
    """Storage for intermediate results that can be released early, for example after a loop iteration."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, _app_folder(spark))

    def store(self, rows: DataFrame, label: str = "rows") -> DataFrame:
        return _write_and_read_back(
            rows, f"{self._folder.uri}/{self._folder.staging()}/{label}"
        )

    def release(self) -> None:
        self._folder.discard()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """On exit, delete everything ``materialize`` wrote in the block, including in ``run_concurrently`` steps.

    Yields a ``materialize`` bound to the enclosing scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    scratch = Scratch(spark)
    token = _scope.set(scratch)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scope.reset(token)
        scratch.release()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a block, so long-running streams do not accumulate scratch files."""
    scratch = Scratch(rows.sparkSession)
    try:
        yield scratch.store(rows)
    finally:
        scratch.release()


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are collected during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        ),
        observation,
    )


def materialize_with_count(
    rows: DataFrame, label: str = "step"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count, without running a second job."""
    rows, observation = observe_metrics(rows, n_rows=count("*"))
    return materialize(rows, label), observation.get["n_rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
