"""Read the landing zone as whole objects or as individual lines with their file's header.

A landing zone is either a directory of files or, when its path ends in ``.parquet``, an archive with
one row per file. An object's key is its path relative to the landing zone root.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    split,
    substr,
    url_decode,
    when,
)

from lakewright.functions.dates import to_utc_ntz
from lakewright.functions.delimited import split_fields
from lakewright.operators.projection import compute_once
from lakewright.operators.skew import lookup, repartition_small_input
from lakewright.sources.files import Folder, resolve_filesystem
from lakewright.sources.tables import SCHEMAS
from lakewright.workspace import materialize

# Text files above this size are read in parallel splits rather than whole by a single task.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024

# Maximum listing parallelism. Each task lists the top level of the landing directory once.
LISTING_TASKS = 16
_LISTING_SCHEMA = "object_key string, landed_at timestamp_ntz, size_bytes bigint"


def is_archive(landing_path: str) -> bool:
    return landing_path.rstrip("/").endswith(".parquet")


def _file_metadata_columns(spark: SparkSession, folder: str) -> list[Column]:
    """Derive ``object_key`` (relative to ``folder``) and ``landed_at`` from each row's source file metadata."""
    uri = col("_metadata.file_path")
    path = when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)
    prefix = Folder(spark, folder).qualified().rstrip("/") + "/"
    return [
        substr(path, lit(len(prefix) + 1)).alias("object_key"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("landed_at"),
    ]


def list_objects(spark: SparkSession, landing_path: str) -> DataFrame:
    """Return ``object_key``, ``landed_at`` and ``size_bytes`` per file. Files in a directory are not opened.

    Spark's file listing skips empty files and names starting with ``_``, so tasks list the directory directly,
    each handling a shard of the subdirectories. Only names starting with a dot, such as checksum files, are excluded.
    """
    if is_archive(landing_path):
        return (
            read_objects(spark, landing_path)
            .withColumn("size_bytes", body_bytes())
            .drop("body")
        )
    fs, root = resolve_filesystem(Folder(spark, landing_path).qualified().rstrip("/"))
    n_tasks = min(spark.sparkContext.defaultParallelism, LISTING_TASKS)
    schema = pa.schema(
        {
            "object_key": pa.string(),
            "landed_at": pa.timestamp("us"),
            "size_bytes": pa.int64(),
        }
    )

    def list_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = {
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        }
        root_entries = fs.get_file_info(FileSelector(root))
        assigned = [
            entry
            for entry in root_entries
            if crc32(entry.path.encode()) % n_tasks in shard_ids
        ]
        nested = (
            fs.get_file_info(FileSelector(entry.path, recursive=True))
            for entry in assigned
            if not entry.is_file
        )
        for entries in chain([assigned], nested):
            files = [entry for entry in entries if entry.is_file]
            keys = [file.path[len(root) + 1 :] for file in files]
            mtimes_us = [file.mtime_ns // 1_000_000 * 1_000 for file in files]
            yield pa.record_batch(
                [keys, mtimes_us, [file.size for file in files]], schema=schema
            )

    listing_df = spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        list_shards, _LISTING_SCHEMA
    )
    return listing_df.filter(~col("object_key").rlike(r"(\A|/)\."))


def _read_hidden_objects(
    spark: SparkSession, folder: str, key_filter: Column
) -> DataFrame:
    """Read the empty and underscore-prefixed files that match ``key_filter``, one row per file.

    Spark's readers skip these files, except for names like ``_a=b``, which they treat as partitions.
    """
    fs, root = resolve_filesystem(Folder(spark, folder).qualified())

    def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, key in enumerate(batch["object_key"].to_pylist()):
                with fs.open_input_stream(f"{root}/{key}") as file:
                    yield batch.slice(index, 1).append_column(
                        "body", pa.array([file.read().decode(errors="replace")])
                    )

    is_hidden = (col("size_bytes") == 0) | col("object_key").rlike(
        r"(\A|/)_[^/=]*(/|\z)"
    )
    hidden_df = (
        list_objects(spark, folder).filter(key_filter & is_hidden).drop("size_bytes")
    )
    return materialize(
        hidden_df.mapInArrow(read_bodies, SCHEMAS["landing_objects"]), "unseen-files"
    )


def body_bytes() -> Column:
    return octet_length("body").cast("bigint")


def text_to_objects(df: DataFrame, folder: str, *extra_columns: str) -> DataFrame:
    """Add the source file's key and arrival time to rows read from ``folder`` by Spark's text source."""
    return df.select(
        *_file_metadata_columns(df.sparkSession, folder),
        col("value").alias("body"),
        *extra_columns,
    )


def _read_text(spark: SparkSession, folder: str, whole: bool) -> DataFrame:
    """Read whole files or individual lines, along with the file size and split start offset."""
    text_df = spark.read.text(
        folder, wholetext=whole, lineSep="\n", recursiveFileLookup=True
    )
    return text_to_objects(
        text_df, folder, "_metadata.file_size", "_metadata.file_block_start"
    )


def read_objects(
    spark: SparkSession, landing_path: str, key_filter: Column | None = None
) -> DataFrame:
    """Return one row per file with ``object_key``, ``landed_at`` and the full ``body``.

    With ``key_filter``, a predicate on ``object_key``, all matching files are returned. Without it, a directory's
    empty files and names starting with ``_`` are treated as marker files and skipped.
    """
    if is_archive(landing_path):
        df = spark.read.schema(SCHEMAS["landing_objects"]).parquet(landing_path)
        return df if key_filter is None else df.filter(key_filter)
    df = _read_text(spark, landing_path, whole=True).select(
        "object_key", "landed_at", "body"
    )
    return (
        df
        if key_filter is None
        else df.filter(key_filter).union(
            _read_hidden_objects(spark, landing_path, key_filter)
        )
    )


def _header_columns(first_line: Column) -> list[Column]:
    header = regexp_replace(first_line, "\\A\ufeff", "")
    return [header.alias("header"), split_fields(header).alias("header_fields")]


def split_lines(objects_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data ``line``, with the file's first line as ``header``.

    Each non-empty file also produces one row with a null ``line``, which represents the header itself.
    Lines end at LF or CRLF, and any byte-order mark is stripped from the header.
    """
    unix_text = replace("body", lit("\r\n"), lit("\n"))
    split_df = compute_once(
        objects_df.filter(col("body") != ""), lines=split(unix_text, "\n")
    )
    with_header_df = split_df.select(
        "object_key", "landed_at", *_header_columns(col("lines")[0]), "lines"
    )
    lines_df = with_header_df.select("*", posexplode("lines").alias("position", "text"))
    return _select_data_lines(lines_df, is_header=col("position") == 0)


def _select_data_lines(lines_df: DataFrame, is_header: Column) -> DataFrame:
    return lines_df.filter(is_header | (col("text") != "")).select(
        "object_key",
        "landed_at",
        "header",
        "header_fields",
        when(~is_header, col("text")).alias("line"),
    )


def _get_first_lines(first_splits_df: DataFrame) -> DataFrame:
    """Return each file's ``first_line`` and how often it occurs in the file's first split (``n_copies``).

    Uses ``mapInArrow`` because line order is only visible to the task reading the split, not to column expressions.
    """

    def find_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_rows, n_copies = {}, Counter()
        for batch in batches:
            for key in batch["object_key"].unique().to_pylist():
                lines = batch.filter(pc.equal(batch["object_key"], key))
                first_row = first_rows.setdefault(key, lines.take([0]))
                n_copies[key] += pc.equal(
                    lines["text"], first_row["text"][0]
                ).true_count
        for key, first_row in first_rows.items():
            yield first_row.append_column("n_copies", pa.array([n_copies[key]]))

    schema = "object_key string, landed_at timestamp_ntz, text string, n_copies bigint"
    first_lines_df = first_splits_df.select(
        "object_key", "landed_at", "text"
    ).mapInArrow(find_first_lines, schema)
    return first_lines_df.withColumnRenamed("text", "first_line")


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _split_large_file_lines(df: DataFrame) -> DataFrame:
    """Produce the output of ``split_lines`` for files read in splits, where only the first split has the header.

    The first pass materializes the headers so they can be broadcast without shuffling any lines. The second pass
    cannot distinguish a header from identical lines in the first split, so these are all filtered out and added back.
    """
    df = df.withColumn("text", _strip_trailing_cr(col("body")))
    in_first_split = col("file_block_start") == 0
    headers_df = _get_first_lines(df.filter(in_first_split)).select(
        "*", *_header_columns(col("first_line"))
    )
    headers_df = materialize(headers_df, "headers")

    with_header_df = lookup(df.drop("landed_at"), headers_df, ["object_key"])
    data_df = with_header_df.filter(
        ~in_first_split | ~col("text").eqNullSafe(col("first_line"))
    )
    copy_number = explode(sequence(lit(1), "n_copies"))
    copies_df = headers_df.withColumnRenamed("first_line", "text").withColumn(
        "copy", copy_number
    )
    return _select_data_lines(data_df, lit(False)).unionByName(
        _select_data_lines(copies_df, col("copy") == 1)
    )


def read_lines(
    spark: SparkSession,
    landing_path: str,
    key_filter: Column,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the files whose ``object_key`` matches ``key_filter`` and split them as ``split_lines`` does.

    In a directory, a file truncated between CR and LF is treated as having a complete last line, regardless of size.
    """
    if is_archive(landing_path):
        return split_lines(
            repartition_small_input(
                read_objects(spark, landing_path).filter(key_filter), "object_key"
            )
        )
    is_small = col("file_size") <= whole_file_bytes
    small_df = (
        _read_text(spark, landing_path, whole=True)
        .filter(key_filter & is_small)
        .select("object_key", "landed_at", "body")
    )
    whole_files_df = small_df.union(
        _read_hidden_objects(spark, landing_path, key_filter)
    )
    body = col("body")
    terminated_body = when(body.endswith("\r"), concat(body, lit("\n"))).otherwise(body)
    lines_df = split_lines(whole_files_df.withColumn("body", terminated_body))
    large_df = _read_text(spark, landing_path, whole=False).filter(
        key_filter & ~is_small
    )
    return (
        lines_df
        if large_df.isEmpty()
        else lines_df.unionByName(_split_large_file_lines(large_df))
    )
