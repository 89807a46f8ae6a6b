import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm import joins
from lakewright.llm.tasks import slice_batches, rebatch_by_key
from lakewright.llm.words import Texts, Words, factorize_rows
from tests.llm.support import make_corpus_df, make_shingles, words_of
from tests.support import final_plan

TEXTS = st.lists(st.none() | st.text("abAB é\n\t\x1c ", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_do_not_span_text_boundaries(texts):
    words = Words(Texts(pa.array(["left out", *texts], pa.string())[1:]))
    decoded = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashes_are_equal_iff_shingles_are_equal(texts, shingle_size):
    hashes, offsets = Words(Texts(pa.array(texts, pa.string())), lower=True).shingles(
        shingle_size
    )
    expected = [make_shingles(text, shingle_size) for text in texts]
    all_shingles = sum(expected, [])
    assert list(np.diff(offsets)) == list(map(len, expected))
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )


def test_factorize_rows_does_not_overflow():
    large_values = np.array([2**31, 0, 2**31, 2**31])
    assert list(
        factorize_rows(np.array([0, 0, 4, 0]), large_values, large_values, large_values)
    ) == [0, 1, 2, 0]


def test_slice_batches_preserves_all_rows_intact():
    texts = ["a" * 4, None, "b" * 30, "", "c" * 4, "d" * 4, "e"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches(iter([pa.record_batch({"text": texts})]), 10)
    ]
    assert slices == [texts[:3], texts[3:6], texts[6:]]


@given(st.lists(st.integers(0, 4), min_size=1).map(sorted), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": keys}).to_batches(batch_size)
    keys_by_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert sum(keys_by_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))


def test_lookup_is_broadcast_only_within_threshold(spark, as_if_large, monkeypatch):
    docs_df = make_corpus_df(spark, [(1, "one"), (2, "two"), (7, "seven")])
    lookup = joins.MaterializedLookup(spark.range(3).toDF("doc_id"), "test")
    for threshold, is_broadcast in [(3, True), (2, False)]:
        monkeypatch.setattr(joins, "BROADCAST_VALUES", threshold)
        joined_df = lookup.onto(docs_df, ["doc_id"])
        assert ("Broadcast" in final_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 2
