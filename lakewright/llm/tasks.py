"""Helpers for running Arrow and NumPy code over a corpus in batches of a few megabytes of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lakewright
from lakewright.sources.files import Folder
from lakewright.workspace import scratch_folder

# A task's intermediate arrays are a few dozen times larger than the slice of text it is processing.
SLICE_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

_prepared_app_ids: set[str] = set()
_prepare_lock = threading.Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Also lowers the Arrow batch size unless the session already sets it. A default 64 MB batch would be copied
    several times in off-heap memory, only to be split into slices.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)
    sc = spark.sparkContext
    package_dir = Path(lakewright.__file__).parent
    with _prepare_lock:
        if sc.applicationId in _prepared_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, scratch_folder(spark, "code"))
        folder.create_bytes("lakewright-tasks.zip", zip_buffer.getvalue())
        sc.addPyFile(f"{folder.qualified()}/lakewright-tasks.zip")
        _prepared_app_ids.add(sc.applicationId)


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def corpus(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs_df.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def slice_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES, columns: Sequence[str] = ("text",)
) -> Batches:
    """Split batches on row boundaries into slices with about ``slice_bytes`` bytes in ``columns``.

    Memory freed by Arrow and the C allocator is released between slices; otherwise a worker would stay at peak usage.
    """
    for batch in batches:
        pa.system_memory_pool().release_unused()
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Batches, key_col: str) -> Batches:
    """Regroup batches sorted by the integer column ``key_col`` so that no key spans multiple batches."""
    pending = []
    for batch in batches:
        keys = batch[key_col].to_numpy()
        if last_group_start := np.searchsorted(keys, keys[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        elif pending and pending[-1][key_col][0].as_py() != keys[0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield lists of columns, each an array or a Python list."""
    prepare_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Map each slice of ``df`` to output columns with ``func``. ``df`` must have a ``text`` column."""
    return map_batches(df, lambda batches: map(func, slice_batches(batches)), schema)


def filter_texts(
    docs_df: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, unchanged and without a shuffle."""
    prepare_executors(docs_df.sparkSession)
    renamed_df = docs_df.toDF(
        *(
            "text" if name == "text" else f"c{i}"
            for i, name in enumerate(docs_df.columns)
        )
    )

    def filter_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, slice_bytes):
            yield batch.filter(pa.array(predicate(batch["text"])))

    return renamed_df.mapInArrow(filter_partition, renamed_df.schema).toDF(
        *docs_df.columns
    )
