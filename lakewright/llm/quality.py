"""Document quality filtering.

Count-based heuristics reject clearly low-quality documents. The rest are filtered by their share of content, as
labelled by a line classifier.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from lakewright.llm.line_crf import BOILERPLATE, CONTENT, LineCrf
from lakewright.llm.tasks import corpus, filter_texts, map_slices
from lakewright.llm.words import (
    Texts,
    Words,
    sizes_to_bounds,
    coverage,
    factorize_rows,
    list_array,
    bounds_to_segment_ids,
)

SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Prior weights of the line features, which each range from 0 to 1. A positive weight indicates boilerplate.
PRIOR_WEIGHTS = {
    "constant": -1.0,
    "length": -1.0,
    "ends_sentence": -1.0,
    "symbols_per_word": 10.0,
    "exclamations_per_word": 6.0,
    "capital_share": 3.0,
    "digit_share": 3.0,
    "stutter_share": 8.0,
    "repeated_share": 1.0,
    "is_duplicate": 2.0,
}
PRIOR = LineCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# Lines per training sequence, and the maximum lines per chunk taken from a single document.
_CHAIN_LINES, _RUN_LINES = 12, 4

_REPORT_COLUMNS = {
    **dict.fromkeys(
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        "bigint",
    ),
    "base_failed": "boolean",
    "kept": "boolean",
    "content_share": "double",
    "boilerplate_lines": "array<bigint>",
}


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def _in_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a word trigram occurring more than once in the same text."""
    text_idx = bounds_to_segment_ids(words.bounds)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    trigram_ids = factorize_rows(
        text_idx[starts], *(words.codes[starts + offset] for offset in range(3))
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    return coverage(repeated_starts, repeated_starts + 3, len(text_idx)) > 0


class LineFeatures:
    """Counts and features for each non-blank line. Text ``i`` has lines ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, column: pa.Array):
        texts = Texts(column)
        words = Words(texts)
        line_offsets = np.union1d(
            texts.bounds, np.flatnonzero(texts.bytes == ord("\n")) + 1
        )
        word_bounds = np.searchsorted(words.starts, line_offsets)
        nonblank_idx = np.flatnonzero(np.diff(word_bounds))
        starts = line_offsets[nonblank_idx]
        first_words = word_bounds[nonblank_idx]
        end_words = word_bounds[nonblank_idx + 1]
        ends = line_offsets[nonblank_idx + 1] - (
            texts.bytes[line_offsets[nonblank_idx + 1] - 1] == ord("\n")
        )
        self.bounds = np.searchsorted(starts, texts.bounds)
        self.text = bounds_to_segment_ids(self.bounds)
        self.number = (
            nonblank_idx - np.searchsorted(line_offsets, texts.bounds)[self.text]
        )

        def count_bytes(byte_set: bytes) -> np.ndarray:
            return np.diff(
                np.searchsorted(
                    np.flatnonzero(texts.among(byte_set)),
                    np.append(starts, len(texts.raw)),
                )
            )

        def sum_per_line(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first_words, dtype=np.int64)

        first_seen: dict[tuple[int, bytes], int] = {}
        spans = enumerate(zip(self.text.tolist(), starts.tolist(), ends.tolist()))
        self.is_duplicate = np.array(
            [
                first_seen.setdefault((text_idx, texts.raw[start:end]), i) < i
                for i, (text_idx, start, end) in spans
            ],
            bool,
        )
        self.n_words = end_words - first_words
        self.n_chars = sum_per_line(words.ends - words.starts) - count_bytes(
            _CONTINUATION_BYTES
        )
        self.n_symbols = count_bytes(SYMBOLS)
        self.n_repeat_words = sum_per_line(_in_repeated_trigram(words))
        repeats_previous_word = np.diff(words.codes, prepend=-1) == 0
        repeats_previous_word[first_words] = False
        features = {
            "constant": np.ones(len(starts)),
            "length": np.log(self.n_words) / np.log(100),
            "ends_sentence": np.isin(
                texts.bytes[words.ends[end_words - 1] - 1], list(b".?")
            ),
            "symbols_per_word": self.n_symbols / self.n_words,
            "exclamations_per_word": count_bytes(b"!") / self.n_words,
            "capital_share": count_bytes(string.ascii_uppercase.encode())
            / np.maximum(self.n_chars, 1),
            "digit_share": count_bytes(string.digits.encode())
            / np.maximum(self.n_chars, 1),
            "stutter_share": sum_per_line(repeats_previous_word) / self.n_words,
            "repeated_share": self.n_repeat_words / self.n_words,
            "is_duplicate": self.is_duplicate,
        }
        self.features = np.minimum(
            np.column_stack([features[name] for name in PRIOR_WEIGHTS]), 1.0
        )

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_bounds(counts)[self.bounds])


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 2000, max_lines: int = 16
) -> LineCrf:
    """Fit the line classifier to ``labels``, which map ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad).

    Training samples up to ``max_documents`` labelled documents by id hash, and up to ``max_lines`` lines from the
    middle of each. Lines inherit their document's label. Short chunks of lines are shuffled into training sequences,
    since whole documents would teach the model that labels never change. Null labels are ignored, and a document with
    conflicting labels counts as bad. Returns ``PRIOR`` unless the sample contains both classes.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )

    def extract_features(batch: pa.RecordBatch) -> list:
        lines = LineFeatures(batch["text"])
        sizes = np.minimum(np.diff(lines.bounds), max_lines)
        starts = (lines.bounds[:-1] + lines.bounds[1:] - sizes) // 2
        features = [
            lines.features[start : start + size].tobytes()
            for start, size in zip(starts, sizes)
        ]
        return [batch["doc_id"], batch["quality"], features]

    doc_features = map_slices(
        corpus(docs).join(broadcast(sampled_labels), "doc_id"),
        extract_features,
        "doc_id bigint, quality int, features binary",
    )
    chunks = []
    for _, quality, feature_bytes in sorted(
        doc_features.groupBy("doc_id", "quality").agg(F.min("features")).collect()
    ):
        features = np.frombuffer(feature_bytes).reshape(-1, len(PRIOR_WEIGHTS))
        labelled = np.column_stack(
            [features, np.full(len(features), CONTENT if quality else BOILERPLATE)]
        )
        chunks += [
            labelled[i : i + _RUN_LINES] for i in range(0, len(labelled), _RUN_LINES)
        ]
    if len({chunk[0, -1] for chunk in chunks}) < 2:
        return PRIOR
    lines = np.concatenate(
        [chunks[i] for i in np.random.default_rng(0).permutation(len(chunks))]
    )
    sequences = np.resize(
        lines, (-(-len(lines) // _CHAIN_LINES), _CHAIN_LINES, lines.shape[1])
    )
    return PRIOR.fitted(
        np.ascontiguousarray(sequences[..., :-1]), sequences[..., -1].astype(int)
    )


def _evaluate_texts(
    column: pa.Array, model: LineCrf, thresholds: QualityThresholds
) -> dict:
    lines = LineFeatures(column)
    is_content = model.decode(lines.features, lines.bounds) == CONTENT
    n_words = lines.per_text(lines.n_words)
    n_repeat_words = lines.per_text(lines.n_repeat_words)
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    content_share = lines.per_text(lines.n_words * is_content) / np.maximum(n_words, 1)
    return {
        "n_words": n_words,
        "word_chars": lines.per_text(lines.n_chars),
        "n_symbols": lines.per_text(lines.n_symbols),
        "n_dup_lines": lines.per_text(lines.is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= thresholds.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": list_array(
            lines.number[~is_content], sizes_to_bounds(~is_content)[lines.bounds]
        ),
    }


def evaluate_quality(
    docs: DataFrame,
    model: LineCrf = PRIOR,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics for every row of ``docs``, including duplicates and null ids, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a word trigram that occurs more than once in the text.
    - ``base_failed``: the text has too few words, or too many repeated words.
    - ``boilerplate_lines``: zero-based numbers of the lines that ``model`` labels as boilerplate.
    - ``content_share``: the fraction of words on non-boilerplate lines.
    - ``kept``: ``base_failed`` is false and ``content_share`` meets the threshold.

    A null or blank text has zero counts and content share, and is not kept. Texts are evaluated in full, other columns
    are ignored, and empty input returns no rows.
    """

    def evaluate_batch(batch: pa.RecordBatch) -> list:
        metrics = _evaluate_texts(batch["text"], model, thresholds)
        return [batch["doc_id"], *(metrics[name] for name in _REPORT_COLUMNS)]

    schema = ", ".join(
        [
            "doc_id bigint",
            *(f"{name} {data_type}" for name, data_type in _REPORT_COLUMNS.items()),
        ]
    )
    return map_slices(corpus(docs), evaluate_batch, schema)


def drop_low_quality(
    docs: DataFrame,
    model: LineCrf = PRIOR,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    return filter_texts(
        docs, lambda texts: _evaluate_texts(texts, model, thresholds)["kept"]
    )
