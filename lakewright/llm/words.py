"""Vectorized tokenization and shingling of a batch of texts, using flat NumPy arrays."""

import string

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"
LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# The odd multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def sizes_to_bounds(sizes) -> np.ndarray:
    """Convert the sizes of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Encode rows of small non-negative integers as zero-based codes, with one code per distinct row."""
    key = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * base >= 2**63:
            key = pa.array(key).dictionary_encode().indices.to_numpy().astype(np.int64)
        key = key * base + column
    return pa.array(key).dictionary_encode().indices.to_numpy()


def binary_array(content, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a buffer, split at the byte offsets in ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class Texts:
    """UTF-8 texts in one contiguous buffer: text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``. Nulls become empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.raw = content[bounds[0] : bounds[-1]].to_pybytes() if content else b""
        self.bytes = np.frombuffer(self.raw, np.uint8)
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.raw.translate(bytes(byte in byte_values for byte in range(256))), bool
        )


class Words:
    """Dictionary-encoded words from splitting texts on ASCII ``separators``.

    Word ``w`` spans bytes ``starts[w]:ends[w]`` and is ``vocabulary[codes[w]]``, so equal codes mean equal words.
    Text ``i`` has ``counts[i]`` words, starting at index ``bounds[i]``.
    """

    def __init__(
        self, texts: Texts, separators: bytes = WHITESPACE, lower: bool = False
    ):
        is_separator = texts.among(separators)
        boundary_before = np.concatenate([[True], is_separator])
        boundary_after = np.concatenate([is_separator, [True]])
        boundary_before[texts.bounds] = boundary_after[texts.bounds] = True
        self.starts = np.flatnonzero(boundary_before[:-1] & ~is_separator)
        self.ends = np.flatnonzero(boundary_after[1:] & ~is_separator) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        word_bytes = texts.raw.translate(LOWER_CASE if lower else None, separators)
        encoded = binary_array(
            word_bytes, sizes_to_bounds(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's ``width``-word shingles, in order, and their bounds per text.

        A text with at least one but fewer than ``width`` words produces a single shingle.
        """
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]
        padded = np.insert(word_hashes, np.repeat(self.bounds[1:], width - 1), 0)
        hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes = hashes * GOLDEN + padded[offset : offset + len(hashes)]
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_starts = self.bounds[:-1] + (width - 1) * np.arange(len(shingle_counts))
        return mix64(hashes[ranges(text_starts, shingle_counts)]), sizes_to_bounds(
            shingle_counts
        )
