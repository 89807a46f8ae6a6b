"""Find and remove exact and near-duplicate passages, both across and within documents.

1. Generate compact windows from each text's tokens, once per hash function.
2. Join each window to the first occurrence of its min-hash, ordered by ``doc_id`` and position. The number of
   collisions is therefore linear, not quadratic, in the number of documents that contain a passage.
3. For each document pair, use an interval join to find the spans where windows of enough hash functions collide.
4. Verify those candidate spans against both texts.
5. The first document with a given min-hash may contain only part of a passage. So n-grams whose min-hashes are all
   shared, but which were not verified as exact matches, are hashed in full and joined to their own first occurrence.
   This guarantees that no exact duplicate is missed.

In this module, an n-gram is a sequence of ``min_words`` consecutive words.

There are hundreds of windows per document, so they are serialized into blocks for the first shuffle. To avoid skew, a
task sends only one window per min-hash to that hash's bucket. The rest are distributed evenly and get their source
from a salted join.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
)

from lakewright.llm.compact_windows import (
    PrunedCartesianTrees,
    find_interval_overlaps,
    are_windows_similar,
)
from lakewright.llm.joins import MaterializedLookup, nest_rows, unnest_rows
from lakewright.llm.tasks import (
    Batches,
    corpus,
    map_batches,
    prepare_executors,
    slice_batches,
    rebatch_by_key,
)
from lakewright.llm.words import (
    GOLDEN,
    Texts,
    Words,
    changes,
    coverage,
    mix64,
    bounds_to_segment_ids,
    ranges,
    find_true_runs,
)
from lakewright.operators.skew import lookup
from lakewright.workspace import materialize, scratch_scope

# A window record: its min-hash (``key``), the position of that hash (``anchor``), and ``n_starts`` passage start
# positions beginning at ``anchor - lead``.
_WINDOW = np.dtype(
    [
        ("key", "i8"),
        ("doc_id", "i8"),
        ("anchor", "i4"),
        ("lead", "i4"),
        ("n_starts", "i4"),
        ("role", "i1"),
    ]
)
# Among a task's windows with the same min-hash, those from the first document are leaders and the rest are followers.
_ALONE, _LEADS, _FOLLOWS = range(3)
_WINDOWS_PER_BLOCK = 600_000
_WINDOWS_PER_BUCKET = 250_000

_COLLISION_SCHEMA = "key bigint, doc_id bigint, anchor int, lead int, n_starts int, source_id bigint, source_anchor int"
_PASSAGE_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, source_id bigint, source_start bigint"
)


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for duplicate passage detection.

    Two n-grams of ``min_words`` words are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent`` percent.

    Min-hashes are computed over tokens of ``token_words`` words. Tokens are longer than shingles because most short
    phrases recur in a large corpus, so their first occurrence would be in an unrelated document.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    token_words: int = 10
    n_hashes: int = 8
    max_miss_rate: float = 0.01

    @property
    def width(self) -> int:
        """The number of shingles in an n-gram."""
        return self.min_words - self.shingle_words + 1

    @property
    def n_tokens(self) -> int:
        return self.min_words - self.token_words + 1

    @property
    def min_votes(self) -> int:
        """The number of min-hashes that must match.

        This is the largest value for which an isolated n-gram at the similarity threshold is missed with a probability
        of at most ``max_miss_rate``, but never less than 1.
        """
        n_edits = (
            self.width
            * (100 - self.percent)
            / (100 + self.percent)
            / self.shingle_words
        )
        n_changed = min(n_edits * self.token_words, self.n_tokens)
        p_match = (self.n_tokens - n_changed) / (self.n_tokens + n_changed)
        n = self.n_hashes
        miss_rate = 0.0
        for votes in range(n):
            miss_rate += (
                math.comb(n, votes) * p_match**votes * (1 - p_match) ** (n - votes)
            )
            if miss_rate > self.max_miss_rate:
                return max(votes, 1)
        return n


def _generate_minhash_windows(
    batch: pa.RecordBatch, config: RepeatConfig
) -> Iterator[np.ndarray]:
    tokens, bounds = Words(Texts(batch["text"]), lower=True).shingles(
        config.token_words
    )
    trees = PrunedCartesianTrees(bounds, config.n_tokens)
    doc_ids = batch["doc_id"].to_numpy()
    for multiplier in (
        mix64(np.arange(1, config.n_hashes + 1, dtype=np.uint64) * GOLDEN) | 1
    ):
        hashes = tokens * multiplier
        compact_windows = trees.windows(hashes)
        first_start, end_start = compact_windows.starts(config.n_tokens)
        windows = np.zeros(len(compact_windows.text), _WINDOW)
        windows["key"], windows["doc_id"] = (
            mix64(hashes[compact_windows.anchor]).view(np.int64),
            doc_ids[compact_windows.text],
        )
        windows["anchor"] = compact_windows.anchor - bounds[compact_windows.text]
        windows["lead"], windows["n_starts"] = (
            compact_windows.anchor - first_start,
            end_start - first_start,
        )
        yield windows


def _generate_exact_windows(
    batch: pa.RecordBatch, config: RepeatConfig
) -> Iterator[np.ndarray]:
    """Generate a window per n-gram that starts in a ``shared`` span but no ``settled`` span, keyed by its full hash."""
    words = Words(Texts(batch["text"]), lower=True)
    hashes, bounds = words.shingles(config.min_words)
    n_ngrams = np.maximum(words.counts - config.min_words + 1, 0)

    def spans_to_mask(spans: pa.ListArray) -> np.ndarray:
        row = np.repeat(np.arange(len(spans)), spans.value_lengths())
        starts, ends = (
            bounds[row] + np.minimum(field.to_numpy(), n_ngrams[row])
            for field in spans.flatten().flatten()
        )
        return coverage(starts, ends, len(hashes)) > 0

    positions = np.flatnonzero(
        spans_to_mask(batch["shared"]) & ~spans_to_mask(batch["settled"])
    )
    text_idx = bounds_to_segment_ids(bounds)[positions]
    windows = np.zeros(len(positions), _WINDOW)
    windows["key"], windows["doc_id"] = (
        hashes[positions].view(np.int64),
        batch["doc_id"].to_numpy()[text_idx],
    )
    windows["anchor"], windows["n_starts"] = positions - bounds[text_idx], 1
    yield windows


def _find_duplicate_keys(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows with a duplicate key and, for each, the index of that key's first occurrence."""
    codes = pa.array(windows["key"]).dictionary_encode().indices.to_numpy()
    dup_idx = np.flatnonzero(np.bincount(codes)[codes] > 1)
    dup_idx = dup_idx[
        np.lexsort(
            [windows["anchor"][dup_idx], windows["doc_id"][dup_idx], codes[dup_idx]]
        )
    ]
    return (
        dup_idx,
        dup_idx[
            np.maximum.accumulate(np.arange(len(dup_idx)) * changes(codes[dup_idx]))
        ],
    )


def _serialize_by_bucket(windows: np.ndarray, n_buckets: int) -> list:
    """Serialize windows into one block per bucket, transposed into byte planes to improve shuffle compression."""
    dup_idx, first_idx = _find_duplicate_keys(windows)
    is_follower = windows["doc_id"][dup_idx] != windows["doc_id"][first_idx]
    windows["role"][first_idx[is_follower]], windows["role"][dup_idx[is_follower]] = (
        _LEADS,
        _FOLLOWS,
    )
    salt = mix64(windows["doc_id"].astype(np.uint64)).view(np.int64) * (
        windows["role"] == _FOLLOWS
    )
    order = np.sort((windows["key"] ^ salt) % n_buckets << 32 | np.arange(len(windows)))
    bucket_starts = np.flatnonzero(changes(order >> 32))
    rows = (
        windows.view(np.uint8)
        .reshape(-1, _WINDOW.itemsize)
        .take(order & 0xFFFFFFFF, axis=0)
    )
    return [
        order[bucket_starts] >> 32,
        [block.T.tobytes() for block in np.split(rows, bucket_starts)[1:]],
    ]


def _generate_window_blocks(
    batches: Batches, generate_windows: Callable, n_buckets: int
) -> Iterator[list]:
    pending = []
    for batch in slice_batches(batches):
        pending += generate_windows(batch)
        if sum(map(len, pending)) >= _WINDOWS_PER_BLOCK:
            windows, pending = np.concatenate(pending), []
            yield _serialize_by_bucket(windows, n_buckets)
    if pending:
        yield _serialize_by_bucket(np.concatenate(pending), n_buckets)


def _find_bucket_collisions(batches: Batches) -> Iterator[list]:
    """Yield the windows that share a key, with the key's first occurrence as their source.

    Only leaders and followers retain the key, which they need as a join key.
    """
    for batch in rebatch_by_key(slice_batches(batches, columns=["block"]), "bucket"):
        planes = [
            np.frombuffer(block, np.uint8).reshape(_WINDOW.itemsize, -1)
            for block in batch["block"].to_pylist()
        ]
        windows = np.ascontiguousarray(np.hstack(planes).T).view(_WINDOW).ravel()
        unsalted_idx = np.flatnonzero(windows["role"] != _FOLLOWS)
        source_idx = np.arange(len(windows))
        dup_idx, first_idx = _find_duplicate_keys(windows[unsalted_idx])
        source_idx[unsalted_idx[dup_idx]] = unsalted_idx[first_idx]
        # If a window's start positions extend past its anchor, its key occurs more than once within the window.
        has_collision = (windows["role"] != _ALONE) | (
            windows["n_starts"] > windows["lead"] + 1
        )
        has_collision[unsalted_idx[dup_idx]] = True
        collisions, sources = windows[has_collision], windows[source_idx[has_collision]]
        yield [
            pa.array(collisions["key"], mask=collisions["role"] == _ALONE),
            *(collisions[name] for name in ("doc_id", "anchor", "lead", "n_starts")),
            *(
                pa.array(sources[name], mask=collisions["role"] == _FOLLOWS)
                for name in ("doc_id", "anchor")
            ),
        ]


def _find_collisions(
    texts: DataFrame, generate_windows: Callable, n_windows: int
) -> DataFrame:
    """Return the colliding windows, partitioned and sorted by document.

    ``start`` and ``end`` bound a window's start positions, and ``shift`` is the offset to its key's first occurrence.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(8 * n_partitions, n_windows // _WINDOWS_PER_BUCKET)
    blocks = map_batches(
        texts,
        lambda batches: _generate_window_blocks(batches, generate_windows, n_buckets),
        "bucket int, block binary",
    )
    by_bucket = blocks.repartitionById(
        n_partitions, col("bucket")
    ).sortWithinPartitions("bucket")
    windows = materialize(
        map_batches(by_bucket, _find_bucket_collisions, _COLLISION_SCHEMA), "collisions"
    )

    with_source = windows.filter(col("source_id").isNotNull())
    leaders = (
        with_source.filter(col("key").isNotNull())
        .select("key", "source_id", "source_anchor")
        .distinct()
    )
    followers = windows.filter(col("source_id").isNull()).drop(
        "source_id", "source_anchor"
    )
    start = col("anchor") - col("lead")
    return (
        with_source.unionByName(
            MaterializedLookup(leaders, "leaders").onto(followers, ["key"])
        )
        .select(
            "doc_id",
            "source_id",
            (col("source_anchor") - col("anchor")).alias("shift"),
            start.alias("start"),
            (start + col("n_starts")).alias("end"),
        )
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )


def _filter_earlier_sources(
    batch: pa.RecordBatch, config: RepeatConfig
) -> list[np.ndarray]:
    """Return the columns of collisions whose source is an earlier document, or at least ``min_words`` words earlier."""
    doc_id, source_id, shift, *_ = columns = [
        column.to_numpy().astype(np.int64) for column in batch.columns
    ]
    has_earlier_source = (doc_id != source_id) | (shift <= -config.min_words)
    return [column[has_earlier_source] for column in columns]


def _vote_on_alignments(batch: pa.RecordBatch, config: RepeatConfig) -> list:
    """Return the spans of start positions where enough windows collide at a similar shift, once per candidate shift.

    Windows from the same hash function never overlap, so the overlap depth equals the number of matching min-hashes.
    Spans are padded by ``min_words`` on each side to include words whose own windows point to a different source.
    """
    columns = _filter_earlier_sources(batch, config)
    order = np.lexsort(columns[2::-1])
    doc_id, source_id, shift, start, end = (column[order] for column in columns)
    max_insertions = config.width * (100 - config.percent) // 100
    alignment = np.cumsum(
        changes(doc_id, source_id) | (np.diff(shift, prepend=0) > max_insertions)
    )
    overlap_alignment, overlap_start, overlap_end = find_interval_overlaps(
        alignment, start, end, config.min_votes
    )
    first_overlap = np.searchsorted(
        overlap_alignment << 32 | overlap_end, alignment << 32 | start, "right"
    )
    n_overlaps = (
        np.searchsorted(overlap_alignment << 32 | overlap_start, alignment << 32 | end)
        - first_overlap
    )
    window_idx = np.repeat(np.arange(len(start)), n_overlaps)
    overlap_idx = ranges(first_overlap, n_overlaps)

    is_group_start = changes(doc_id, source_id, shift)
    start = np.maximum(
        np.maximum(start[window_idx], overlap_start[overlap_idx]) - config.min_words, 0
    )
    end = np.minimum(end[window_idx], overlap_end[overlap_idx]) + config.min_words
    group_idx, start, end = find_interval_overlaps(
        (np.cumsum(is_group_start) - 1)[window_idx], start, end, depth=1
    )
    rows = np.flatnonzero(is_group_start)[group_idx]
    return [doc_id[rows], source_id[rows], shift[rows], start, end]


def _find_candidate_spans(batches: Batches, config: RepeatConfig) -> Iterator[list]:
    """Yield the spans that reach ``min_votes`` and, with a null source, the spans whose min-hashes are all shared."""
    for batch in rebatch_by_key(batches, "doc_id"):
        yield _vote_on_alignments(batch, config)
        doc_id, start, end = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("doc_id", "start", "end")
        )
        is_doc_start = changes(doc_id)
        doc_idx, start, end = find_interval_overlaps(
            np.cumsum(is_doc_start) - 1, start, end, config.n_hashes
        )
        yield [
            doc_id[is_doc_start][doc_idx],
            pa.nulls(len(doc_idx), pa.int64()),
            pa.nulls(len(doc_idx), pa.int32()),
            start,
            end,
        ]


def _find_similar_spans(
    shingles: np.ndarray, source_shingles: np.ndarray, config: RepeatConfig
) -> Iterator[tuple[int, int]]:
    """Yield the word spans where the aligned shingles are similar, trimmed to the first and last shared shingle."""
    if np.array_equal(shingles, source_shingles):
        yield 0, len(shingles) + config.shingle_words - 1
        return
    match_starts = np.flatnonzero(
        are_windows_similar(shingles, source_shingles, config.width, config.percent)
    )
    for start, end in zip(
        *find_true_runs(
            coverage(match_starts, match_starts + config.width, len(shingles)) > 0
        )
    ):
        source_set = set(source_shingles[start:end].tolist())
        shared = [
            pos
            for pos, shingle in enumerate(shingles[start:end].tolist(), start)
            if shingle in source_set
        ]
        yield shared[0], shared[-1] + config.shingle_words


def _verify_candidates(batches: Batches, config: RepeatConfig) -> Iterator[list]:
    """Compare each candidate with its source and yield the verified passages.

    Additional rows flagged ``is_settled`` give the spans of start positions whose n-grams match the source exactly.
    """
    for batch in slice_batches(batches, columns=["excerpt", "source_excerpt"]):
        sources = batch["source_excerpt"].dictionary_encode()
        shingles, bounds = Words(Texts(batch["excerpt"]), lower=True).shingles(
            config.shingle_words
        )
        source_shingles, source_bounds = Words(
            Texts(sources.dictionary), lower=True
        ).shingles(config.shingle_words)
        columns = [
            sources.indices,
            *batch.select(
                ["doc_id", "source_id", "shift", "start", "source_start"]
            ).columns,
        ]
        matches = []
        for row, (
            source_idx,
            doc_id,
            source_id,
            shift,
            start,
            source_start,
        ) in enumerate(zip(*map(np.asarray, columns))):
            offset = max(start, -shift)
            excerpt = shingles[bounds[row] : bounds[row + 1]][offset - start :]
            source_excerpt = source_shingles[
                source_bounds[source_idx] : source_bounds[source_idx + 1]
            ][offset + shift - source_start :]
            if (size := min(len(excerpt), len(source_excerpt))) >= config.width:
                spans = _find_similar_spans(
                    excerpt[:size], source_excerpt[:size], config
                )
                matches += [
                    (
                        doc_id,
                        offset + pos,
                        offset + end,
                        source_id,
                        offset + pos + shift,
                        0,
                    )
                    for pos, end in spans
                ]
                for pos, end in zip(
                    *find_true_runs(excerpt[:size] == source_excerpt[:size])
                ):
                    if end - pos >= config.width:
                        matches += [
                            (
                                doc_id,
                                offset + pos,
                                offset + end - config.width + 1,
                                source_id,
                                0,
                                1,
                            )
                        ]
        *columns, is_exact_match = np.array(matches, np.int64).reshape(-1, 6).T
        yield [*columns, is_exact_match.astype(bool)]


def _with_excerpts(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Add an ``excerpt`` of ``n_words`` words from ``start`` in ``doc_id`` to each request, splitting each text once."""
    request_cols = requests.drop("doc_id").columns
    requests_by_doc = requests.groupBy("doc_id").agg(
        collect_set(struct(*request_cols)).alias("requests")
    )
    words = regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0).alias("words")
    excerpt = array_join(F.slice("words", col("start") + 1, "n_words"), " ")
    return (
        MaterializedLookup(
            requests_by_doc,
            "requests",
            (len(request_cols) + 2) * F.size("requests") + 2,
        )
        .onto(texts, ["doc_id"])
        .select("doc_id", "requests", words)
        .select("doc_id", "words", inline("requests"))
        .select("doc_id", *request_cols, excerpt.alias("excerpt"))
    )


def _join_source_excerpts(
    texts: DataFrame, candidates: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Join each candidate span to its own excerpt and its source's excerpt.

    Source excerpts are aligned to power-of-two grids. This bounds the number of excerpts taken from a heavily quoted
    source, and none is more than four times as long as needed.
    """
    n_words = col("end") - col("start") + config.min_words - 1
    grid_size = F.pow(2, ceil(log2(n_words))).cast("int")
    source_pos = greatest(col("start") + col("shift"), lit(0))
    requests = candidates.withColumns(
        {
            "n_words": n_words,
            "source_start": source_pos - source_pos % grid_size,
            "source_words": 2 * grid_size,
        }
    ).drop("end")
    join_keys = ["source_id", "source_start", "source_words"]
    sources = _with_excerpts(
        texts, requests.select(*join_keys).toDF("doc_id", "start", "n_words")
    )
    return lookup(
        _with_excerpts(texts, requests),
        sources.toDF(*join_keys, "source_excerpt"),
        join_keys,
        "inner",
    )


def _merge_consecutive_matches(batch: pa.RecordBatch, config: RepeatConfig) -> list:
    """Merge consecutive exact n-gram matches with the same shift into passages.

    Passages that are covered by neighbouring passages from the same source are dropped.
    """
    doc_id, source_id, _, start, _ = columns = _filter_earlier_sources(batch, config)
    order = np.lexsort([start, source_id, doc_id])
    doc_id, source_id, shift, start, _ = (column[order] for column in columns)
    is_passage_start = changes(doc_id, source_id, shift) | (
        np.diff(start, prepend=0) > 1
    )
    end = start[np.roll(is_passage_start, -1)] + config.min_words
    doc_id, source_id, shift, start = (
        column[is_passage_start] for column in (doc_id, source_id, shift, start)
    )

    is_first = changes(doc_id, source_id)
    keep_mask = is_first | np.roll(is_first, -1)
    covered_end = 0
    for i in range(len(start)):
        if keep_mask[i] or start[i + 1] > covered_end:
            keep_mask[i], covered_end = True, end[i]
    return [
        column[keep_mask] for column in (doc_id, start, end, source_id, start + shift)
    ]


def _find_verbatim_passages(
    texts: DataFrame,
    shared_spans: DataFrame,
    exact_spans: DataFrame,
    config: RepeatConfig,
) -> DataFrame:
    """Find exact duplicates among the n-grams that start in ``shared_spans``, with the first occurrence as source.

    Identical n-grams have identical min-hashes, so these spans include every occurrence of a duplicated n-gram.
    N-grams in ``exact_spans`` are skipped: they are already reported and cannot be a first occurrence.
    """
    n_ngrams = shared_spans.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    span = struct("start", "end")
    spans_by_doc = (
        shared_spans.select("doc_id", span.alias("shared"))
        .unionByName(
            exact_spans.select("doc_id", span.alias("settled")),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(*(collect_set(name).alias(name) for name in ("shared", "settled")))
        .filter(F.size("shared") > 0)
    )
    with_spans = MaterializedLookup(
        spans_by_doc, "runs", 4 * (F.size("shared") + F.size("settled")) + 4
    ).onto(texts, ["doc_id"])
    return map_batches(
        _find_collisions(
            with_spans, lambda batch: _generate_exact_windows(batch, config), n_ngrams
        ),
        lambda batches: (
            _merge_consecutive_matches(batch, config)
            for batch in rebatch_by_key(batches, "doc_id")
        ),
        _PASSAGE_SCHEMA,
    )


def find_repeated_passages(
    docs: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return one row per duplicate passage.

    In each row, words ``start`` to ``end`` of ``doc_id`` duplicate those from ``source_start`` of ``source_id``.

    A passage is a chain of overlapping near-duplicate n-grams. Passages in one document may overlap if they have
    different sources. Words are split on ASCII whitespace and indexed from 0, with A-Z lowercased; ends are
    exclusive. The source is a document with a lower id, or the same document at least ``min_words`` words earlier.

    Every exact duplicate n-gram is covered by a passage. An edited n-gram is compared only with the first occurrences
    of its min-hashes, so it can be missed.

    Null texts, texts shorter than ``min_words`` and rows with a null id have no passages. Rows that share an id count
    as one document, so duplicate rows have no effect. Texts are searched in full, other columns are ignored, and empty
    input returns no rows.
    """
    texts = corpus(docs).filter(col("doc_id").isNotNull())
    with scratch_scope(docs.sparkSession) as materialize_result:
        estimated_words = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // 4
        n_windows = 2 * config.n_hashes * estimated_words // config.n_tokens
        candidates = map_batches(
            _find_collisions(
                texts, lambda batch: _generate_minhash_windows(batch, config), n_windows
            ),
            lambda batches: _find_candidate_spans(batches, config),
            "doc_id bigint, source_id bigint, shift int, start int, end int",
        )
        candidates, has_source = (
            materialize(candidates, "stretches"),
            col("source_id").isNotNull(),
        )
        excerpt_pairs = _join_source_excerpts(
            texts, candidates.filter(has_source), config
        )
        verified = map_batches(
            excerpt_pairs,
            lambda batches: _verify_candidates(batches, config),
            f"{_PASSAGE_SCHEMA}, is_settled boolean",
        )
        verified = materialize(verified, "verified")
        verbatim = _find_verbatim_passages(
            texts, candidates.filter(~has_source), verified.filter("is_settled"), config
        )
        return materialize_result(
            verified.filter("NOT is_settled")
            .drop("is_settled")
            .union(verbatim)
            .distinct(),
            "passages",
        )


def _remove_spans(column: pa.Array, spans: pa.ListArray) -> pa.Array:
    texts = column.to_pylist()
    affected_rows = np.flatnonzero(spans.is_valid())
    affected_texts = Texts(column.take(affected_rows))
    words = Words(affected_texts)
    for i, (row, row_spans) in enumerate(zip(affected_rows, spans.take(affected_rows))):
        first_word, n_words = words.bounds[i], words.counts[i]
        starts, ends = (
            np.minimum(field.to_numpy(), n_words)
            for field in row_spans.values.flatten()
        )
        offsets = np.append(
            words.starts[first_word : first_word + n_words],
            affected_texts.bounds[i + 1],
        )
        offsets[0] = affected_texts.bounds[i]
        retained_spans = zip(*find_true_runs(coverage(starts, ends, n_words) == 0))
        if n_words:
            texts[row] = b"".join(
                affected_texts.raw[offsets[start] : offsets[end]]
                for start, end in retained_spans
            ).decode()
    return pa.array(texts, column.type)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` and their trailing whitespace from each text, preserving all rows and columns.

    The document with the lowest id keeps its first copy. A fully duplicated text becomes empty; null stays null.
    """
    prepare_executors(docs.sparkSession)
    spans_by_doc = passages.groupBy("doc_id").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    nested_docs = nest_rows(docs).withColumn("text", make_valid_utf8("text"))

    def remove_from_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield batch.drop_columns("spans").set_column(
                1, "text", _remove_spans(batch["text"], batch["spans"])
            )

    with_spans = MaterializedLookup(
        spans_by_doc, "spans", 4 * F.size("spans") + 2
    ).onto(nested_docs, ["doc_id"], "left")
    return unnest_rows(
        with_spans.mapInArrow(remove_from_batches, nested_docs.schema), docs
    )
