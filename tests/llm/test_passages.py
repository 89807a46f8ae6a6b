import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lakewright.llm import queries
from lakewright.llm.compact_windows import (
    PrunedCartesianTrees,
    find_interval_overlaps,
    are_windows_similar,
)
from lakewright.llm.passages import (
    RepeatConfig,
    find_repeated_passages,
    remove_passages,
)
from lakewright.llm.words import sizes_to_bounds
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_words,
    in_order,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    make_shingles,
    with_clashing_columns,
)


def tree_nodes(values: list[int], left: int, right: int, width: int) -> list[tuple]:
    if right - left + 1 < width:
        return []
    min_index = min(range(left, right + 1), key=values.__getitem__)
    left_nodes = tree_nodes(values, left, min_index - 1, width)
    right_nodes = tree_nodes(values, min_index + 1, right, width)
    return [*left_nodes, (left, min_index, right), *right_nodes]


@given(
    st.lists(st.integers(0, 999), unique=True, max_size=50),
    st.integers(0, 50),
    st.integers(1, 8),
)
def test_windows_match_pruned_cartesian_tree_nodes(values, boundary, width):
    boundary = min(boundary, len(values))
    windows = PrunedCartesianTrees(np.array([0, boundary, len(values)]), width).windows(
        np.array(values, np.uint64) << 32
    )
    expected = tree_nodes(values, 0, boundary - 1, width) + tree_nodes(
        values, boundary, len(values) - 1, width
    )
    assert list(zip(windows.left, windows.anchor, windows.right)) == expected


@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 6))
def test_each_sliding_window_maps_to_one_anchor_at_its_minimum(values, width):
    windows = PrunedCartesianTrees(sizes_to_bounds([len(values)]), width).windows(
        np.array(values, np.uint64) << 32
    )
    actual = [
        (i, values[anchor])
        for anchor, *span in zip(windows.anchor, *windows.starts(width))
        for i in range(*span)
    ]
    assert actual == [
        (i, min(values[i : i + width])) for i in range(len(values) - width + 1)
    ]


@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 12), st.integers(1, 6))),
    st.integers(1, 3),
)
def test_interval_join_finds_positions_meeting_min_overlap_depth(intervals, min_depth):
    group, start, size = np.array(intervals, np.int64).reshape(-1, 3).T
    actual = [
        (key, i)
        for key, *span in zip(
            *find_interval_overlaps(group, start, start + size, min_depth)
        )
        for i in range(*span)
    ]
    covered = [
        (key, interval_start + offset)
        for key, interval_start, length in intervals
        for offset in range(length)
    ]
    assert actual == sorted(
        {position for position in covered if covered.count(position) >= min_depth}
    )


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=5, max_size=30)
)
def test_windows_are_compared_by_jaccard_similarity(pairs):
    left, right = np.array(pairs).T
    window_sets = [
        (set(left[i : i + 5]), set(right[i : i + 5])) for i in range(len(pairs) - 4)
    ]
    assert are_windows_similar(left, right, 5, 60).tolist() == [
        5 * len(a & b) >= 3 * len(a | b) for a, b in window_sets
    ]


def test_min_votes_increases_with_threshold_and_hash_count():
    assert (
        1
        < RepeatConfig().min_votes
        < RepeatConfig(percent=100).min_votes
        == 8
        < RepeatConfig(n_hashes=32).min_votes
    )


def test_finds_and_removes_exact_and_near_duplicate_passages(spark, shuffled_joins):
    passage = generate_text(100, 200, 200).split()

    def embed_passage(doc_id: int, words: list[str]) -> tuple:
        return (
            doc_id,
            f"{generate_text(doc_id, doc_id)}\n{' '.join(words)}\n{generate_text(-doc_id - 500, 30)}",
        )

    rows = [
        embed_passage(10, passage),
        embed_passage(11, passage[:51]),
        embed_passage(12, replace_words(" ".join(passage), 60, 130).split()),
        embed_passage(13, [*passage[:100], "two", "more", *passage[100:]]),
        embed_passage(14, passage[100:140]),
        embed_passage(15, replace_words(" ".join(passage), *range(0, 200, 12)).split()),
        (16, f"{generate_text(116, 80)} {generate_text(116, 80)}"),
    ]
    docs_df = make_corpus_df(spark, rows, 3)
    passages_df = find_repeated_passages(docs_df)
    assert collect_sorted_rows(passages_df.filter("doc_id != 13")) == [
        (11, 11, 62, 10, 10),
        (12, 12, 212, 10, 10),
        (16, 80, 160, 16, 0),
    ]
    expected_texts = {
        doc_id: f"{generate_text(doc_id, doc_id)}\n{generate_text(-doc_id - 500, 30)}"
        for doc_id in (11, 12, 13)
    }
    expected_texts[16] = f"{generate_text(116, 80)} "
    assert (
        dict(collect_sorted_rows(remove_passages(docs_df, passages_df)))
        == dict(rows) | expected_texts
    )


def test_passage_shared_by_all_documents_is_attributed_to_first(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 1 + doc_id % 7)} {generate_text(-5000, 55)} {generate_text(doc_id + 1000, 9)}",
        )
        for doc_id in range(600)
    ]
    expected = [
        (doc_id, 1 + doc_id % 7, 56 + doc_id % 7, 0, 1) for doc_id in range(1, 600)
    ]
    # Two documents happen to share the word after the passage, which adds one more repeated window.
    assert rows[540][1].split()[8:58] == rows[521][1].split()[10:60]
    expected = in_order([*expected, (540, 8, 58, 521, 10)])
    for n_partitions in (1, 7):
        assert (
            collect_sorted_rows(
                find_repeated_passages(make_corpus_df(spark, rows, n_partitions))
            )
            == expected
        )


def test_finds_passage_despite_partial_matches_in_earlier_documents(
    spark, shuffled_joins
):
    a, b, c = (generate_text(seed, 20) for seed in (901, 902, 903))
    bodies = [f"{a} {b}", f"{b} {c}"] * 3 + [f"{a} {b} {c}"] * 4
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20 + doc_id)} {body} {generate_text(doc_id + 100, 30)}",
        )
        for doc_id, body in enumerate(bodies)
    ]
    expected = [(doc_id, 20 + doc_id, 80 + doc_id, 6, 26) for doc_id in (7, 8, 9)]
    assert (
        collect_sorted_rows(find_repeated_passages(make_corpus_df(spark, rows, 3)))
        == expected
    )


def test_covers_all_exact_repeats_in_boilerplate(spark):
    rng = random.Random(0)
    lines = [generate_text(900 + size, size) for size in (1, 7, 12, 20, 21, 33, 40)]
    rows = [
        (doc_id, " ".join(rng.choices(lines, k=rng.randint(1, 12))))
        for doc_id in range(300)
    ]
    first_occurrence = {}
    repeated_positions = set()
    source_ids = set()
    for doc_id, text in rows:
        words = text.split()
        for i in range(len(words) - 49):
            source_id = first_occurrence.setdefault(tuple(words[i : i + 50]), doc_id)
            if source_id != doc_id:
                repeated_positions.update(
                    (doc_id, position) for position in range(i, i + 50)
                )
                source_ids.add(source_id)
    passages = collect_sorted_rows(
        find_repeated_passages(make_corpus_df(spark, rows, 3))
    )
    assert repeated_positions and not repeated_positions - {
        (doc_id, i) for doc_id, start, end, *_ in passages for i in range(start, end)
    }
    assert source_ids <= {source_id for *_, source_id, _ in passages}


def test_keeps_only_first_occurrence_within_document(spark):
    rows = [
        (1, f"{generate_text(1, 50)} " * 3),
        (
            2,
            f"{generate_text(2, 90)} {generate_text(20, 30)} {replace_words(generate_text(2, 90), 45)}",
        ),
        (3, f"{generate_text(3, 20)} " * 10),
        (4, "again " * 500),
        (5, f"{generate_text(5, 40)} {generate_text(50, 30)} {generate_text(5, 40)}"),
        (6, "short " * 99),
    ]
    docs_df = make_corpus_df(spark, rows)
    deduplicated_texts = dict(
        collect_sorted_rows(remove_passages(docs_df, find_repeated_passages(docs_df)))
    )
    for (doc_id, text), n_kept_words in zip(rows, [50, 120, 60, 50, 110, 99]):
        assert deduplicated_texts[doc_id].split() == text.split()[:n_kept_words]


def test_handles_edge_case_rows(spark):
    long_doc_words = EDGE_CASE_ROWS[-1][1].split()
    rows = [
        *EDGE_CASE_ROWS,
        (20, " ".join(long_doc_words[-60:])),
        (21, "AGAIN " * 70),
        (None, generate_text(6, 120)),
    ]
    docs_df = with_clashing_columns(make_corpus_df(spark, rows))
    passages_df = find_repeated_passages(docs_df)
    repeated_word_spans = [
        (2**63 - 1, 0, 70, 21, 0),
        *((2**63 - 1, i, i + 50, 21, 0) for i in (*range(21, 2950, 50), 2950)),
    ]
    assert collect_sorted_rows(passages_df) == in_order(
        [
            (7, 0, 120, 6, 0),
            (20, 0, 60, 10, len(long_doc_words) - 60),
            *repeated_word_spans,
        ]
    )
    expected_texts = {7: "", 20: "", 2**63 - 1: ""}
    deduplicated_df = remove_passages(docs_df, passages_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = in_order(
        (doc_id, expected_texts.get(doc_id, text), "spans") for doc_id, text in rows
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "spans") == expected


def test_long_source_document_is_not_replicated_per_match(spark):
    docs_df = make_corpus_df(
        spark, [(doc_id, f"{generate_text(1, 97)} " * 4000) for doc_id in (1, 2)]
    )
    deduplicated_df = remove_passages(docs_df, find_repeated_passages(docs_df))
    assert [len(text.split()) for _, text in collect_sorted_rows(deduplicated_df)] == [
        97,
        0,
    ]


def test_handles_empty_corpus(spark):
    docs_df = make_corpus_df(spark, [])
    assert remove_passages(docs_df, find_repeated_passages(docs_df)).count() == 0


def test_covers_all_exact_repeats_in_sample_without_false_positives(spark, sample_dir):
    report = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.repeated_passages(spark, sample_dir))
    }
    shingles = {
        doc_id: list(map(hash, make_shingles(text, 5)))
        for doc_id, text in sorted(read_sample_rows(sample_dir))
    }
    first_occurrence = {}
    repeated_positions = defaultdict(set)
    for doc_id, hashes in shingles.items():
        for i in range(len(hashes) - 45):
            if first_occurrence.setdefault(
                hash(tuple(hashes[i : i + 46])), (doc_id, i)
            ) <= (doc_id, i - 50):
                repeated_positions[doc_id].update((i, i + 49))
    assert len(repeated_positions) > 50 and report.keys() == shingles.keys()

    all_source_ids = {
        source for _, _, source_ids, _ in report.values() for source in source_ids
    }
    for doc_id, (shares_passage, n_removed_words, _, passages) in report.items():
        covered = {
            i for passage in passages for i in range(passage["start"], passage["end"])
        }
        assert covered >= repeated_positions[doc_id] and len(covered) == n_removed_words
        assert shares_passage == (bool(covered) or doc_id in all_source_ids)
        for start, end, source_id, source_start in (
            passage.values() for passage in passages
        ):
            passage_shingles = set(shingles[doc_id][start : end - 4])
            assert (source_id, source_start) <= (doc_id, start - 50)
            assert len(passage_shingles & set(shingles[source_id])) >= 0.75 * len(
                passage_shingles
            )
