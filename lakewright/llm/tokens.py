"""Tokenization that matches the ``tokenizers`` library exactly while encoding each distinct word only once."""

import hashlib
import json
import os
import re
import string
from array import array
from collections.abc import Iterable
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from lakewright.llm.words import Texts, binary_array, sizes_to_bounds

# DataFrames store a sequence of token ids as a binary value of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Memory limit per Python worker for the cache of token ids by word.
MEMO_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 256

# Standard pre-tokenizer pattern for vocabularies with end-of-word markers. Drops whitespace, unlike a byte-level split.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_SPLIT = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
# Normalizers with no effect across word boundaries, plus one that only matters when whitespace is preserved.
_WORDWISE_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}]
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

_PUNCTUATION = ".,;:!?"
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Latin-1 letters remain letters under the normalizers above, so neither pre-tokenizer splits these words.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether splitting with ``_find_word_boundaries`` is known to preserve this tokenizer's output."""
    pre_tokenizers = _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")
    drops_whitespace = pre_tokenizers == [
        _WORD_SPLIT,
        _BYTE_SPLIT | {"use_regex": False},
    ]
    safe_normalizers = _WORDWISE_NORMALIZERS + [_COLLAPSE_WHITESPACE] * drops_whitespace

    def is_safe_added_token(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not depends_on_context and bool(
            re.fullmatch(rf"[<\[][^\s{_PUNCTUATION}]*", token["content"])
        )

    return (
        (drops_whitespace or pre_tokenizers == [_BYTE_SPLIT])
        and all(
            step in safe_normalizers
            for step in _get_stage_steps(definition["normalizer"], "normalizers")
        )
        and all(map(is_safe_added_token, definition["added_tokens"]))
    )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets of text boundaries, spaces before a word, and punctuation marks after a letter."""
    is_boundary = np.zeros(len(texts.raw) + 1, bool)
    is_boundary[texts.bounds] = True
    space_offsets = np.flatnonzero((texts.bytes == ord(" ")) & ~is_boundary[1:])
    is_boundary[
        space_offsets[~_MAY_START_WHITESPACE[texts.bytes[space_offsets + 1]]]
    ] = True
    punctuation_offsets = np.flatnonzero(texts.among(_PUNCTUATION.encode()))
    is_boundary[
        punctuation_offsets[_IS_ASCII_LETTER[texts.bytes[punctuation_offsets - 1]]]
    ] = True
    return np.flatnonzero(is_boundary)


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(
        np.array(offsets), np.frombuffer(ids, np.uint32)
    )


class Encoder:
    """Tokenizer wrapper that encodes without adding special tokens, truncating or padding.

    The tokenizer file is read on the driver. Broadcast the encoder so that each Python worker reuses one instance and
    its word cache across the job's tasks. If the tokenizer's tokens may span words, texts are encoded whole.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> "Encoder":
        """Load ``file_name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], file_name))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @property
    def version(self) -> str:
        """Digest of everything that determines the token ids: the tokenizer file and the library version."""
        return hashlib.sha256(
            f"{tokenizers.__version__}\n{self._definition}".encode()
        ).hexdigest()

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> pa.Table | None:
        """Cache of token ids by word, or ``None`` if words cannot be encoded independently.

        Holds the first words encountered, which include the frequent ones.
        """
        if not _supports_wordwise_encoding(json.loads(self._tokenizer.to_str())):
            return None
        return pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_list(pa.uint32())}
        ).empty_table()

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        batches = batched(
            texts.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            _WORDS_PER_CALL,
        )
        encode = self._tokenizer.encode_batch_fast
        return _to_id_list_array(
            encoding.ids
            for batch in batches
            for encoding in encode(list(batch), add_special_tokens=False)
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode words that need no splitting by normalizing them in batches and calling the model directly."""
        normalizer = self._tokenizer.normalizer
        tokenize = self._tokenizer.model.tokenize
        byte_level = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        space = " " if self._tokenizer.pre_tokenizer.pre_tokenize_str(" ") else ""

        def preprocess(batch: tuple[bytes, ...]) -> list[str]:
            joined = b"0".join(batch).decode().replace(" ", space)
            ((encoded, _),) = byte_level.pre_tokenize_str(
                normalizer.normalize_str(joined) if normalizer else joined
            )
            return encoded.split("0")

        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        return _to_id_list_array(
            [token.id for token in tokenize(word)]
            for batch in batches
            for word in preprocess(batch)
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding cache misses and caching them if they fit."""
        word_indices = pc.index_in(self._memo["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        is_plain = np.asarray(
            pc.match_substring_regex(
                words.take(misses).cast(pa.large_string()), _PLAIN_WORD
            )
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        misses = np.concatenate([plain_misses, other_misses])
        new_ids = pa.concat_arrays(
            [
                self._encode_plain(words.take(plain_misses)),
                self._encode_each(words.take(other_misses)),
            ]
        )
        ids = pa.concat_arrays(
            [*self._memo["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        new_entries = pa.table({"word": words.take(misses), "ids": new_ids})
        if len(new_entries) and self._memo.nbytes + new_entries.nbytes <= MEMO_BYTES:
            self._memo = pa.concat_tables([self._memo, new_entries])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def encode(
        self, column: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        texts = Texts(column)
        if self._memo is None:
            split_offsets = texts.bounds
            id_lists = self._encode_each(binary_array(texts.raw, split_offsets))
        else:
            split_offsets = _find_word_boundaries(texts)
            words = binary_array(texts.raw, split_offsets).dictionary_encode()
            id_lists = self._recall(words.dictionary).take(words.indices)
        ids = id_lists.flatten().to_numpy().astype(ID_TYPE, copy=False)
        offsets = sizes_to_bounds(id_lists.value_lengths().to_numpy())[
            np.searchsorted(split_offsets, texts.bounds)
        ]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
