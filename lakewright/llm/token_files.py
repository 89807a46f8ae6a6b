"""Store a tokenized corpus as Arrow stream files that a trainer can memory-map for random access.

Documents are concatenated in ``doc_id`` order and split into fixed-length sequences. Each shard has two files:

- ``<name>.tokens.arrows``: batches of the fixed-size lists ``input_ids`` (16 or 32 bits, depending on the vocabulary)
  and ``attention_mask`` (one bit per id, false only for the padding in the shard's last sequence).
- ``<name>.documents.arrows``: ``doc_id`` and ``n_tokens`` per document, since ``end_id`` can also occur mid-document.

The Parquet table ``manifest`` lists the shards and is written last. Each task attempt uses unique file names, so
orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakewright.errors import TableMismatchError
from lakewright.llm.tasks import Batches, corpus, map_batches, slice_batches
from lakewright.llm.tokens import ID_TYPE, Encoder
from lakewright.llm.words import binary_array, sizes_to_bounds
from lakewright.sources.files import Folder, resolve_filesystem
from lakewright.workspace import materialize

_SHARD_SCHEMA = (
    "shard int, name string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)
_DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
_OPEN_SHARDS = 256


@dataclass(frozen=True)
class TokenFileLayout:
    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256

    def schema(self, max_token_id: int) -> pa.Schema:
        id_type = (
            pa.uint16()
            if max(max_token_id, self.end_id, self.pad_id) < 2**16
            else pa.uint32()
        )
        length = self.sequence_length
        return pa.schema(
            {
                "input_ids": pa.list_(id_type, length),
                "attention_mask": pa.list_(pa.bool_(), length),
            }
        )


def _build_sequence_batch(
    ids: np.ndarray, layout: TokenFileLayout, schema: pa.Schema
) -> pa.RecordBatch:
    padded = np.pad(
        ids, (0, -len(ids) % layout.sequence_length), constant_values=layout.pad_id
    )
    columns = pa.array(padded, schema.field("input_ids").type.value_type), pa.array(
        np.arange(len(padded)) < len(ids)
    )
    list_arrays = [
        pa.FixedSizeListArray.from_arrays(column, layout.sequence_length)
        for column in columns
    ]
    return pa.record_batch(list_arrays, schema=schema)


def _write_shard(
    batches: Batches,
    uri: str,
    encoder: Encoder,
    layout: TokenFileLayout,
    schema: pa.Schema,
) -> Iterator[list]:
    slices = slice_batches(batches)
    if (batch := next(slices, None)) is None:
        return
    fs, folder = resolve_filesystem(uri)
    fs.create_dir(folder)
    shard_id = TaskContext.get().partitionId()
    shard_name = f"shard-{shard_id:06}-{uuid.uuid4().hex[:12]}"
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    pending = np.empty(0, ID_TYPE)
    n_documents = 0
    n_tokens = 0
    with (
        fs.open_output_stream(f"{folder}/{shard_name}.tokens.arrows") as tokens_file,
        fs.open_output_stream(
            f"{folder}/{shard_name}.documents.arrows"
        ) as documents_file,
        pa.ipc.new_stream(tokens_file, schema) as tokens_writer,
        pa.ipc.new_stream(documents_file, _DOCUMENTS_SCHEMA) as documents_writer,
    ):
        while batch is not None:
            ids, offsets = encoder.encode(batch["text"], layout.end_id)
            documents_writer.write(
                pa.record_batch(
                    [batch["doc_id"], np.diff(offsets)], schema=_DOCUMENTS_SCHEMA
                )
            )
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(ids)
            pending = np.concatenate([pending, ids])
            while len(pending) >= tokens_per_batch:
                tokens_writer.write(
                    _build_sequence_batch(pending[:tokens_per_batch], layout, schema)
                )
                pending = pending[tokens_per_batch:]
            batch = next(slices, None)
        if len(pending):
            tokens_writer.write(_build_sequence_batch(pending, layout, schema))
    yield [
        [shard_id],
        [shard_name],
        [n_documents],
        [n_tokens],
        [-(-n_tokens // layout.sequence_length)],
    ]


def write_token_files(
    docs_df: DataFrame, folder: str, encoder: Encoder, layout: TokenFileLayout
) -> None:
    """Tokenize the corpus and write one shard per ``doc_id`` range. ``folder`` must not already contain a corpus.

    Null or empty text is written as just ``end_id``, and long text spans as many sequences as needed. Rows with a
    null id sort first. Rows with duplicate ids are all written, ordered by text. Other columns are ignored, and
    empty input produces a manifest with no shards.
    """
    target = Folder(docs_df.sparkSession, folder)
    if target.exists("manifest"):
        raise TableMismatchError(f"{folder} already holds a tokenized corpus")
    uri = target.qualified()
    schema = layout.schema(encoder.largest_id)
    encoder_bc = docs_df.sparkSession.sparkContext.broadcast(encoder)
    sorted_df = (
        corpus(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards_df = map_batches(
        sorted_df,
        lambda batches: _write_shard(batches, uri, encoder_bc.value, layout, schema),
        _SHARD_SCHEMA,
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    materialize(shards_df, "shards").withColumn(
        "first_token", token_offset
    ).write.parquet(f"{uri}/manifest")


def _read_shard(uri: str, shard_name: str, token_offset: int) -> Iterator[list]:
    fs, folder = resolve_filesystem(uri)
    with (
        fs.open_input_stream(f"{folder}/{shard_name}.tokens.arrows") as tokens_file,
        fs.open_input_stream(
            f"{folder}/{shard_name}.documents.arrows"
        ) as documents_file,
    ):
        tokens_reader, pending = pa.ipc.open_stream(tokens_file), np.empty(0, ID_TYPE)
        for doc_batch in pa.ipc.open_stream(documents_file):
            offsets, chunks = sizes_to_bounds(doc_batch["n_tokens"].to_numpy()), [
                pending
            ]
            while sum(map(len, chunks)) < offsets[-1]:
                batch = tokens_reader.read_next_batch()
                chunks.append(
                    batch["input_ids"]
                    .flatten()
                    .filter(batch["attention_mask"].flatten())
                    .to_numpy()
                )
            ids, pending = np.split(
                np.concatenate(chunks, dtype=ID_TYPE), [offsets[-1]]
            )
            packed_ids = binary_array(ids, offsets * ID_TYPE.itemsize)
            yield [
                doc_batch["doc_id"],
                token_offset + offsets[:-1],
                doc_batch["n_tokens"],
                packed_ids,
            ]
            token_offset += offsets[-1]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``."""
    uri = Folder(spark, folder).qualified()
    manifest_df = spark.read.schema(f"{_SHARD_SCHEMA}, first_token bigint").parquet(
        f"{uri}/manifest"
    )

    def read_shards(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard["name"], shard["first_token"])

    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return map_batches(
        repartitioned_df,
        read_shards,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenSequences:
    """Random-access dataset for training: ``sequences[i]`` returns ``(input_ids, attention_mask)`` for sequence ``i``.

    ``folder`` must be on a local or mounted disk. Both Arrow arrays are zero-copy views of the memory-mapped file,
    as is ``input_ids.to_numpy()``. Opening a shard reads only its batch headers.
    """

    def __init__(self, folder: str):
        manifest = pq.read_table(f"{folder}/manifest").sort_by("shard")
        self._paths = [
            f"{folder}/{name}.tokens.arrows" for name in manifest["name"].to_pylist()
        ]
        self._bounds = sizes_to_bounds(manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        index = range(len(self))[index]
        shard_index = np.searchsorted(self._bounds, index, "right") - 1
        batches = _memory_map_batches(self._paths[shard_index])
        batch_index, row = divmod(index - self._bounds[shard_index], len(batches[0]))
        return (
            batches[batch_index]["input_ids"][row].values,
            batches[batch_index]["attention_mask"][row].values,
        )


@lru_cache(_OPEN_SHARDS)
def _memory_map_batches(path: str) -> list[pa.RecordBatch]:
    with pa.memory_map(path) as file:
        return list(pa.ipc.open_stream(file))
