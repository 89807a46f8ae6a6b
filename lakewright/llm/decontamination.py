"""Detect benchmark contamination in a training corpus using a suffix array per corpus shard.

Every suffix of every benchmark item is searched in every shard. Shards are built in the tasks that read the
documents, so the corpus is never shuffled. Benchmark items are written to shared storage and streamed through each
shard in batches, so the benchmark size is not limited by memory either.

Tokenization lowercases A-Z and treats every non-alphanumeric ASCII character as a word separator.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from lakewright.llm.suffix_array import Matches, SuffixArray
from lakewright.llm.tasks import (
    Batches,
    corpus,
    filter_texts,
    map_batches,
    slice_batches,
    text_or_empty,
)
from lakewright.llm.words import (
    Texts,
    Words,
    sizes_to_bounds,
    coverage,
    list_array,
    ranges,
)
from lakewright.sources.files import Folder, resolve_filesystem
from lakewright.workspace import scratch_folder

# A task needs about 25 times this much memory. Larger shards mean fewer searches, which helps with large benchmarks.
SHARD_BYTES = 4 * 1024 * 1024

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_END_OF_DOCUMENT, _NO_MATCH = 0, -1
_ITEMS_PER_READ = 8192
# A task caches the benchmark in memory across shards if it has at most this many words.
_MAX_CACHED_WORDS = 2_000_000

_REPORT_COLUMNS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "contaminated": "boolean",
    "matches": "array<struct<start: bigint, n_words: bigint>>",
}


@dataclass(frozen=True)
class OverlapConfig:
    """N-gram overlap thresholds for flagging a document as contaminated.

    A window is ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter. A document
    is contaminated if it contains at least one window and matching windows cover at least ``min_percent`` of its words.
    """

    window_words: int = 13
    min_percent: int = 5


class _BenchmarkItems:
    """A benchmark persisted as Parquet, iterable as batches of item IDs and tokenized texts."""

    def __init__(self, benchmark: DataFrame):
        spark = benchmark.sparkSession
        folder = Folder(spark, scratch_folder(spark, "benchmark"))
        item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
        benchmark.select(item_id, text_or_empty().alias("text")).distinct().hint(
            "rebalance"
        ).write.parquet(folder.uri)
        self._uri = folder.qualified()
        self._names = [name for name in folder.names() if name.startswith("part-")]
        self._kept = None

    def _read(self) -> Batches:
        """Read the benchmark in batches, coalescing small files because each batch requires a separate search."""
        (filesystem, folder), buffer = resolve_filesystem(self._uri), []
        for name in self._names:
            with filesystem.open_input_file(f"{folder}/{name}") as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    _ITEMS_PER_READ, use_threads=False
                ):
                    buffer.append(batch)
                    if sum(map(len, buffer)) >= _ITEMS_PER_READ:
                        yield pa.concat_batches(buffer)
                        buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def __iter__(self) -> Iterator[tuple[np.ndarray, Words]]:
        if self._kept is not None:
            yield from self._kept
            return
        cache, n_words = [], 0
        for batch in slice_batches(self._read()):
            words = Words(Texts(batch["text"]), _SEPARATORS, lower=True)
            tokenized_batch = batch["item_id"].to_numpy(zero_copy_only=False), words
            n_words += len(words.codes)
            cache = [*cache, tokenized_batch] if n_words <= _MAX_CACHED_WORDS else None
            yield tokenized_batch
        self._kept = cache


def _bounds_with_sentinels(words: Words) -> np.ndarray:
    """Return the text boundaries after appending a sentinel to each text."""
    return sizes_to_bounds(words.counts + 1)


def _locate(bounds: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map each global position to a text index and an offset within that text."""
    text_idx = np.searchsorted(bounds, positions, "right") - 1
    return text_idx, positions - bounds[text_idx]


class _ShardIndex:
    def __init__(self, texts: pa.Array):
        words = Words(Texts(texts), _SEPARATORS, lower=True)
        self.n_words = words.counts
        self.bounds = _bounds_with_sentinels(words)
        self._vocabulary = words.vocabulary
        self.suffixes = SuffixArray(
            np.insert(words.codes + 1, words.bounds[1:], _END_OF_DOCUMENT)
        )

    def search(self, items: Words) -> Iterator[Matches]:
        symbols = (
            pc.add(pc.index_in(items.vocabulary, self._vocabulary), 1)
            .fill_null(_NO_MATCH)
            .to_numpy()
        )
        return self.suffixes.search(
            np.insert(symbols[items.codes], items.bounds[1:], _NO_MATCH)
        )


def _compute_contamination(
    texts: pa.Array, items: _BenchmarkItems, overlap: OverlapConfig
) -> dict:
    shard = _ShardIndex(texts)
    max_lengths = np.zeros(shard.bounds[-1], np.int64)
    items_by_range = defaultdict(set)
    for item_ids, words in items:
        item_bounds = _bounds_with_sentinels(words)
        for length, starts, low, high in shard.search(words):
            item_idx, _ = _locate(item_bounds, starts)
            window_sizes = np.minimum(words.counts[item_idx], overlap.window_words)
            for i in np.flatnonzero(window_sizes == length):
                items_by_range[low[i], high[i]].add(item_ids[item_idx[i]])
            unique_lows, unique_idx = np.unique(
                low[window_sizes <= length], return_index=True
            )
            positions = shard.suffixes.order[
                ranges(
                    unique_lows, high[window_sizes <= length][unique_idx] - unique_lows
                )
            ]
            max_lengths[positions] = np.maximum(max_lengths[positions], length)

    items_by_text = [set() for _ in shard.n_words]
    for (low, high), item_ids in items_by_range.items():
        for text_idx in set(
            _locate(shard.bounds, shard.suffixes.order[low:high])[0].tolist()
        ):
            items_by_text[text_idx] |= item_ids

    starts = np.flatnonzero(max_lengths)
    starts = starts[
        np.diff(np.maximum.accumulate(starts + max_lengths[starts]), prepend=0) > 0
    ]
    n_hit = np.diff(
        sizes_to_bounds(
            coverage(starts, starts + max_lengths[starts], len(max_lengths)) > 0
        )[shard.bounds]
    )
    matches = pa.StructArray.from_arrays(
        [_locate(shard.bounds, starts)[1], max_lengths[starts]], ["start", "n_words"]
    )
    return {
        "n_words": shard.n_words,
        "n_hit": n_hit,
        "item_ids": list(map(sorted, items_by_text)),
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= overlap.min_percent * shard.n_words),
        "matches": list_array(matches, np.searchsorted(starts, shard.bounds)),
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and the ``text`` of the ``benchmark`` items.

    - ``n_words``, ``n_hit``: the total word count and the number of words covered by a matching window.
    - ``item_ids``: the distinct matching ``item_id`` values, as sorted strings. A null ID becomes the empty string.
    - ``contaminated``: whether the document meets the ``overlap`` thresholds.
    - ``matches``: the ``start`` word offset and ``n_words`` of each exact match not contained in a longer one.

    Null texts have no words, and items without words match nothing. Documents are never split or truncated.
    Duplicate rows and rows with a null ID each get a result, and other columns are ignored. An empty corpus
    returns no rows, and an empty benchmark produces no matches.
    """
    items = _BenchmarkItems(benchmark)

    def build_report(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, shard_bytes):
            report = _compute_contamination(batch["text"], items, overlap)
            yield [batch["doc_id"], *(report[name] for name in _REPORT_COLUMNS)]

    schema = ", ".join(
        [
            "doc_id bigint",
            *(f"{name} {data_type}" for name, data_type in _REPORT_COLUMNS.items()),
        ]
    )
    return map_batches(corpus(docs), build_report, schema)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    items = _BenchmarkItems(benchmark)
    return filter_texts(
        docs,
        lambda texts: ~_compute_contamination(texts, items, overlap)["contaminated"],
        shard_bytes,
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the longest corpus match starting at each word of each benchmark item.

    For each ``item_id`` and ``item_start`` with a match of at least ``min_words`` in any shard, return the
    ``n_words`` of the longest match and the ``doc_id`` and ``start`` of one of its occurrences.
    """
    items = _BenchmarkItems(benchmark)

    def search_shards(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, shard_bytes):
            shard = _ShardIndex(batch["text"])
            for item_ids, words in items:
                item_bounds = _bounds_with_sentinels(words)
                max_lengths, positions = np.zeros((2, item_bounds[-1]), np.int64)
                for length, starts, low, _ in shard.search(words):
                    max_lengths[starts], positions[starts] = (
                        length,
                        shard.suffixes.order[low],
                    )
                starts = np.flatnonzero(max_lengths >= max(min_words, 1))
                item_idx, item_start = _locate(item_bounds, starts)
                doc_idx, doc_start = _locate(shard.bounds, positions[starts])
                yield [
                    item_ids[item_idx],
                    item_start,
                    max_lengths[starts],
                    batch["doc_id"].take(doc_idx),
                    doc_start,
                ]

    schema = (
        "item_id string, item_start bigint, n_words bigint, doc_id bigint, start bigint"
    )
    longest_match = F.max(struct("n_words", "doc_id", "start")).alias("best")
    matches = map_batches(corpus(docs), search_shards, schema)
    return (
        matches.groupBy("item_id", "item_start")
        .agg(longest_match)
        .select("item_id", "item_start", "best.*")
    )
