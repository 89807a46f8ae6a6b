"""Web archives as a Spark data source: ``spark.read.format("warc")`` and ``DataFrame.write.format("warc")``.

Filters on header columns are pushed down and evaluated before a record's block is read, and no block is decoded
unless the schema includes ``payload`` or ``http_status``.

A write commits a manifest of its files and their record-aligned split offsets. If a folder has manifests, only the
splits they list are read, so orphan files from failed tasks are ignored. Otherwise each file is a single split.
"""

import io
import json
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewright.llm import warc_records
from lakewright.llm.joins import MaterializedLookup
from lakewright.llm.tasks import (
    SLICE_BYTES,
    Batches,
    prepare_executors,
    slice_batches,
    text_or_empty,
)
from lakewright.llm.warc_records import CorruptArchiveError, WarcRecord
from lakewright.operators.projection import compute_once
from lakewright.sources.files import Folder, resolve_filesystem

# Maps column names to WARC headers. Payload-Length is an extension: the size of the payload that a revisit omits.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
    "payload_length": "Payload-Length",
}
_NUMBER_COLUMNS = ("content_length", "payload_length")
_BLOCK_COLUMNS = {"http_status": "int", "payload": "binary"}
COLUMN_TYPES = {
    **{
        name: "bigint" if name in _NUMBER_COLUMNS else "string"
        for name in HEADER_COLUMNS
    },
    "headers": "map<string, string>",
    "file": "string",
    **_BLOCK_COLUMNS,
}

PAGE_ID_PREFIX = "<urn:lakewright:page:"
# The standard WARC-Profile URI for revisit records whose payload is already archived.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MANIFEST_PREFIX = "_manifest-"
_ROWS_PER_BATCH = 4096

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def _header_value(headers: dict[str, str], column: str) -> str | int | None:
    value = headers.get(HEADER_COLUMNS[column].lower())
    if column in _NUMBER_COLUMNS:
        return int(value) if value and value.isdecimal() else None
    return value


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(condition, (*_COMPARISONS, api.IsNull, api.IsNotNull))
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in HEADER_COLUMNS
    )


def _evaluate_filter(condition: api.Filter, headers: dict[str, str]) -> bool | None:
    """Evaluate a filter with SQL three-valued logic: a comparison with a missing header returns ``None``."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, headers)
        return None if child_result is None else not child_result
    value = _header_value(headers, condition.attribute[0])
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _list_splits(uri: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(path, start, end)`` for each independently readable split of the archives at ``uri``."""
    filesystem, root = resolve_filesystem(uri)
    root_info = filesystem.get_file_info(root)
    files = (
        [root_info]
        if root_info.is_file
        else filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    )
    files = sorted((file for file in files if file.is_file), key=lambda file: file.path)
    manifests = [
        file.path for file in files if file.base_name.startswith(_MANIFEST_PREFIX)
    ]
    for manifest in manifests:
        with filesystem.open_input_stream(manifest) as stream:
            for name, offsets in json.loads(stream.read()).items():
                path = f"{manifest.rpartition('/')[0]}/{name}"
                yield from (
                    (path, start, end) for start, end in zip(offsets, offsets[1:])
                )
    if not manifests:
        archives = (
            file
            for file in files
            if file is root_info or file.base_name.endswith((".warc", ".warc.gz"))
        )
        yield from ((file.path, 0, file.size) for file in archives if file.size)


class WarcReader(api.DataSourceReader):
    """Reads WARC records. Options: ``partitionBytes``, the archive bytes per partition, and ``pushFilters``.

    Spark 4.1 reuses one reader per ``load()``, so filters pushed down by one query would leak into the next on the
    same DataFrame. Pushdown is therefore opt-in, and ``read_warc`` enables it safely.
    """

    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema, self._uri = schema, options["path"]
        self._partition_bytes = int(options.get("partitionBytes", 128 * 1024 * 1024))
        self._takes_filters = options.get("pushFilters", "").lower() == "true"
        self._conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        if not self._takes_filters:
            return filters
        self._conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> Sequence[api.InputPartition]:
        split_groups, n_bytes = [[]], 0
        for path, start, end in _list_splits(self._uri):
            if n_bytes and n_bytes + end - start > self._partition_bytes:
                split_groups.append([])
                n_bytes = 0
            split_groups[-1].append((path, start, end))
            n_bytes += end - start
        return [api.InputPartition(splits) for splits in split_groups]

    def _row(self, record: WarcRecord, path: str) -> dict:
        row = {
            name: _header_value(record.headers, name)
            for name in self._schema.names
            if name in HEADER_COLUMNS
        }
        row |= {"headers": record.headers, "file": path}
        if not _BLOCK_COLUMNS.keys().isdisjoint(self._schema.names):
            is_http = record.headers.get("content-type", "").startswith(
                "application/http"
            )
            block = record.read_block()
            row["http_status"], row["payload"] = (
                warc_records.split_http(block) if is_http else (None, block)
            )
        return row

    def _rows(self, splits: list[tuple[str, int, int]]) -> Iterator[dict]:
        filesystem, _ = resolve_filesystem(self._uri)
        for path, start, end in splits:
            with io.BufferedReader(
                filesystem.open_input_file(path), 256 * 1024
            ) as file:
                try:
                    for record in warc_records.read_records(file, start, end):
                        if all(
                            _evaluate_filter(condition, record.headers)
                            for condition in self._conditions
                        ):
                            yield self._row(record, path)
                except (CorruptArchiveError, EOFError, OSError, zlib.error) as error:
                    raise CorruptArchiveError(f"{path}: {error}") from error

    def read(self, partition: api.InputPartition) -> Batches:
        schema = to_arrow_schema(self._schema)
        rows = []
        n_bytes = 0
        for row in self._rows(partition.value):
            rows.append(row)
            n_bytes += len(row.get("payload", b""))
            if n_bytes >= SLICE_BYTES or len(rows) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    cuts_by_file: dict[str, list[int]]


def _format_http_record(row: dict) -> bytes:
    """Serialize a row as a response record, or as a revisit record with the same HTTP headers and no body."""
    payload = row["payload"] or b""
    is_revisit = row["record_type"] == "revisit"
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    row |= {
        "payload_digest": warc_records.payload_digest(payload),
        "payload_length": len(payload),
        "content_type": "application/http; msgtype=response",
    }
    headers = {header: row.get(name) for name, header in HEADER_COLUMNS.items()}
    headers["WARC-Profile"] = _SAME_PAYLOAD_PROFILE if is_revisit else None
    return warc_records.format_record(
        headers, http_head.encode() + (b"" if is_revisit else payload)
    )


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows with a ``payload`` and header columns, at least ``record_type``, ``record_id`` and ``date``.

    Options: ``gzipLevel``, where 0 disables compression, and ``splitBytes``, the target split size in the manifest.
    """

    def __init__(self, options: dict[str, str]):
        self._uri = options["path"]
        self._level = int(options.get("gzipLevel", 3))
        self._split_bytes = int(options.get("splitBytes", 8 * 1024 * 1024))

    def write(self, iterator: Batches) -> _WarcCommitMessage:
        rows = (
            row
            for batch in slice_batches(iterator, columns=["payload"])
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return _WarcCommitMessage({})
        filesystem, folder = resolve_filesystem(self._uri)
        filesystem.create_dir(folder)
        name = f"pages-{uuid.uuid4().hex}.warc" + ".gz" * bool(self._level)
        offsets = [0]
        n_bytes = 0
        with filesystem.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=SLICE_BYTES
        ) as file:
            for record in map(_format_http_record, chain([first_row], rows)):
                if n_bytes - offsets[-1] >= self._split_bytes:
                    offsets.append(n_bytes)
                n_bytes += file.write(
                    warc_records.gzip_member(record, self._level)
                    if self._level
                    else record
                )
        return _WarcCommitMessage({name: [*offsets, n_bytes]})

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, folder = resolve_filesystem(self._uri)
        filesystem.create_dir(folder)
        manifest = {
            name: offsets
            for message in messages
            for name, offsets in message.cuts_by_file.items()
        }
        name = f"{uuid.uuid4().hex}.json"
        with filesystem.open_output_stream(f"{folder}/_draft-{name}") as file:
            file.write(json.dumps(manifest).encode())
        filesystem.move(f"{folder}/_draft-{name}", f"{folder}/{_MANIFEST_PREFIX}{name}")


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema(COLUMN_TYPES)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options)


def _build_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable filter pushdown for Python data sources."""
    prepare_executors(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(WarcSource.name())
    ):
        spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
) -> DataFrame:
    """Read the records matching ``where`` from an archive or a folder of archives. A corrupt archive fails the read.

    Spark does not prune columns for Python sources, so list the ``columns`` you need, including those in ``where``.
    Only ``where`` is pushed down. Later filters run after the scan, so the DataFrame is safe to reuse across queries.
    """
    register_warc(spark)
    reader = spark.read.format("warc").options(
        partitionBytes=spark._jconf.filesMaxPartitionBytes(), pushFilters=True
    )
    records = (
        reader.schema(_build_schema(columns))
        .load(Folder(spark, path).qualified())
        .where(where)
    )
    return compute_once(records, **{name: records[name] for name in records.columns})


def archive_pages(
    pages: DataFrame,
    folder: str,
    fetched_at: str,
    min_revisit_bytes: int = 0,
    **options,
) -> None:
    """Append a record for each row of ``page_id``, ``url`` and ``html``, dated ``fetched_at`` (ISO 8601, UTC).

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the lowest page id is written as a response and the others as revisits that refer to it.
    Duplicates are found by grouping on digests rather than full payloads.

    A null URL omits the URI header. A row without an id becomes a response with a random record id. Duplicate rows are
    all written. Payloads are never truncated, other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    register_warc(spark)
    pages = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        col("url").cast("string").alias("target_uri"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    can_deduplicate = (length("payload") >= min_revisit_bytes) & col(
        "page_id"
    ).isNotNull()
    pages = pages.withColumn(
        "digest", when(can_deduplicate, unhex(sha2("payload", 256)))
    )
    id_ranges = pages.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    duplicates = MaterializedLookup(
        id_ranges.where(col("first_id") < col("last_id")).drop("last_id"),
        "repeated",
        lit(7),
    )

    def build_record_id(column: str) -> Column:
        return concat(lit(PAGE_ID_PREFIX), col(column).cast("string"), lit(">"))

    is_revisit = col("page_id") > col("first_id")
    records = duplicates.onto(pages, ["digest"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        coalesce(
            build_record_id("page_id"), concat(lit("<urn:uuid:"), F.uuid(), lit(">"))
        ).alias("record_id"),
        lit(fetched_at).alias("date"),
        "target_uri",
        when(is_revisit, build_record_id("first_id")).alias("refers_to"),
        "payload",
    )
    records.write.format("warc").options(**options).mode("append").save(
        Folder(spark, folder).qualified()
    )
