import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakewright.llm import queries
from lakewright.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    pack_chunks,
)
from lakewright.llm.queries import TRAINING_TOKENIZER
from lakewright.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    in_order,
    library_ids,
    pack_ids,
    collect_sorted_rows,
    read_sample_rows,
    with_clashing_columns,
)


def reference_bin_packing(lengths, capacity: int) -> list[int]:
    """Return the sorted bin loads from naive best-fit decreasing, which scans every bin for each item."""
    bins = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (load for load in bins if load + length <= capacity), default=None
        )
        if best_fit is None:
            bins.append(length)
        else:
            bins[bins.index(best_fit)] += length
    return sorted(bins)


def sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from ``(sequence, offset, length)`` placements, asserting they are contiguous."""
    lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == lengths[sequence]
        lengths[sequence] += length
    assert list(lengths) == list(range(len(lengths)))
    return sorted(lengths.values())


def expected_pieces(rows) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = [*library_ids(TRAINING_TOKENIZER, text), 0]
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            chunks.append((doc_id, start // 2048, start, len(chunk), pack_ids(chunk)))
    return chunks


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_histogram_packing_matches_per_chunk_packing(case):
    capacity, lengths = case
    placements = []
    for run in best_fit_decreasing(Counter(lengths), capacity):
        assert run.first_rank == len(placements)
        for i in range(run.end_rank - run.first_rank):
            sequence, slot = divmod(i, run.per_sequence)
            placements.append(
                (
                    run.first_sequence + sequence,
                    run.first_offset + slot * run.length,
                    run.length,
                )
            )
    assert [placement[2] for placement in placements] == sorted(lengths, reverse=True)
    assert sequence_lengths(placements) == reference_bin_packing(lengths, capacity)


def test_packing_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length + length for length in range(1, 2049)}
    runs = list(best_fit_decreasing(histogram, 2048))
    assert runs[-1].end_rank == sum(histogram.values())
    assert len(runs) < 11 * 2048


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + [(11, "a " * 2047), (12, "a " * 2048)], []],
    ids=["odd", "empty"],
)
def test_sequences_contain_each_chunk_exactly_once(spark, as_if_large, rows):
    chunks_df = chunk_documents(
        with_clashing_columns(make_corpus_df(spark, rows)),
        Encoder.named(TRAINING_TOKENIZER),
        0,
    )
    packed_df = pack_chunks(with_clashing_columns(chunks_df))
    expected = expected_pieces(rows)
    assert collect_sorted_rows(packed_df, *chunks_df.columns) == in_order(expected)
    assert sequence_lengths(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ) == reference_bin_packing([row[3] for row in expected], 2048)

    unpacked = []
    for _, doc_ids, lengths, ids in collect_sorted_rows(assemble_sequences(packed_df)):
        for doc_id, length in zip(doc_ids, lengths):
            unpacked.append((doc_id, ids[: 4 * length]))
            ids = ids[4 * length :]
    assert in_order(unpacked) == in_order((row[0], row[4]) for row in expected)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )


def test_packing_matches_reference_on_sample(spark, sample_dir):
    packed_df = queries.packed_chunks(spark, sample_dir)
    expected = expected_pieces(read_sample_rows(sample_dir))
    actual = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == in_order((*row[:4], zlib.crc32(row[4])) for row in expected)
    assert sequence_lengths(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ) == reference_bin_packing([row[3] for row in expected], 2048)
