"""Pack a corpus into training sequences using best-fit decreasing, splitting documents only when necessary.

Implements Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). The algorithm depends only on the
number of chunks of each length, and treats sequences with equal free space as interchangeable. It therefore runs
once on the length histogram, whose size is bounded by the sequence length, and each chunk's placement is derived
from its rank. The result matches packing all chunks sequentially, with no waste at partition boundaries.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from lakewright.llm.tasks import corpus, map_slices
from lakewright.llm.tokens import ID_TYPE, Encoder
from lakewright.llm.words import binary_array, sizes_to_bounds, bounds_to_segment_ids
from lakewright.operators.ordering import with_row_index
from lakewright.workspace import materialize


class OpenSequences:
    """Sequence ID ranges keyed by free space, indexed by a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        self._largest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of sequences with the least free space that fits ``length``, using a single tree descent."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._n_leaves
        sequences = self._ranges[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences


class PlacementRun(NamedTuple):
    """Consecutively ranked chunks of equal ``length``, assigned to consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Yield placement runs for a histogram of chunk lengths, ranking chunks by descending length.

    Each length splits off at most a few sequence ranges, and filling a range at least halves its free space. This
    gives O(capacity log capacity) runs regardless of the number of chunks.
    """
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    rank = 0
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            new_sequences = range(n_sequences, n_sequences + n_remaining)
            free_space, sequences = open_sequences.take_tightest(length) or (
                capacity,
                new_sequences,
            )
            # The best-fit sequence remains the best fit as long as another chunk of this length fits in it.
            per_sequence = min(free_space // length, n_remaining)
            filled = sequences[: n_remaining // per_sequence]
            n_placed = len(filled) * per_sequence
            yield PlacementRun(
                length,
                rank,
                rank + n_placed,
                filled.start,
                per_sequence,
                capacity - free_space,
            )
            if free_space < capacity:
                open_sequences.add(free_space, sequences[len(filled) :])
            open_sequences.add(free_space - per_sequence * length, filled)
            n_sequences = max(n_sequences, filled.stop)
            rank = rank + n_placed
            n_remaining = n_remaining - n_placed


def chunk_documents(
    docs: DataFrame, encoder: Encoder, eos_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids``. A null or empty text produces one chunk containing only ``eos_id``. Duplicate rows and rows with a null
    ID are treated like any other document. Other columns are ignored, and empty input returns no chunks.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def chunk_batch(batch: pa.RecordBatch) -> list:
        token_ids, bounds = broadcast_encoder.value.encode(batch["text"], eos_id)
        chunk_bounds = sizes_to_bounds(-(-np.diff(bounds) // capacity))
        doc_idx = bounds_to_segment_ids(chunk_bounds)
        chunk_idx = np.arange(len(doc_idx)) - chunk_bounds[doc_idx]
        token_offsets = np.append(
            bounds[doc_idx] + chunk_idx * capacity, len(token_ids)
        )
        chunk_tokens = binary_array(token_ids, token_offsets * ID_TYPE.itemsize)
        return [
            batch["doc_id"].take(doc_idx),
            chunk_idx,
            chunk_idx * capacity,
            np.diff(token_offsets),
            chunk_tokens,
        ]

    return map_slices(
        corpus(docs),
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both zero-based with no gaps.

    Chunks of equal ``length`` are ordered by ``doc_id`` and ``piece``. Only those three columns are sorted, using
    range partitioning that spreads a frequent length across tasks; the other columns are joined back. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    row_struct = struct(chunks.drop("sequence_id", "offset")["*"]).alias("whole")
    materialized = materialize(
        chunks.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "piece",
            "length",
            row_struct,
        ),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")
    plan = np.array(list(best_fit_decreasing(histogram, capacity)), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    runs = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(PlacementRun._fields, plan.T)))
    )

    sort_keys = materialized.select(
        (-col("length")).alias("shortness"), "doc_id", "piece", "row"
    )
    ranked = with_row_index(sort_keys, sort_keys.columns, "rank")
    in_run = (
        (runs.length == -ranked.shortness)
        & (ranked.rank >= runs.first_rank)
        & (ranked.rank < runs.end_rank)
    )
    placements = ranked.join(broadcast(runs), in_run).select(
        "row",
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )
    return materialized.join(placements, "row").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids`` and its chunks' ordered ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
