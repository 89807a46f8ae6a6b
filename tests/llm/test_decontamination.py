import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakewright.llm import queries
from lakewright.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from lakewright.llm.suffix_array import SuffixArray, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    in_order,
    ascii_lower,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    with_clashing_columns,
)

REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
BENCHMARK_WORDS = generate_text(100, 40, 40).split()
BENCHMARK_ITEMS = [
    (9, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[5:25])),
    (10, "Two, words"),
    (11, None),
    (12, "?!"),
    (None, "again " * 14),
]
OVERLAPPING_DOCS = [
    (
        20,
        f"{generate_text(20, 30)} {' '.join(BENCHMARK_WORDS[3:30])} {generate_text(21, 5)}",
    ),
    (21, " ".join(BENCHMARK_WORDS[:12])),
    (22, " ".join(BENCHMARK_WORDS[12:24])),
    (23, f"{generate_text(23, 247)} {'-'.join(BENCHMARK_WORDS[27:])}"),
    (24, f"{generate_text(24, 248)} {'_'.join(BENCHMARK_WORDS[27:])}"),
    (25, "two WORDS, two wordsmiths, two words"),
]


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_contamination(rows, items, width: int = 13) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text)
        for i in range(max(len(words) - width + 1, bool(words))):
            ngram_index[tuple(words[i : i + width])].add(
                "" if item_id is None else str(item_id)
            )
    expected = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = extract_words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[i : i + size])):
                    hit_positions.update(range(i, i + size))
                    item_ids |= matched_ids
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(item_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return in_order(expected)


@given(st.lists(st.integers(0, 2) | st.just(2**29), max_size=60))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert sort_suffixes(np.array(symbols, np.int32)).tolist() == expected


@given(
    st.lists(st.integers(0, 3), max_size=30),
    st.lists(st.sampled_from([-1, 1, 2, 3]), max_size=12),
)
def test_suffix_array_search_finds_all_substring_matches(text, patterns):
    suffix_array = SuffixArray(np.array([*text, 0]))
    actual = {
        (start, length, position)
        for length, *spans in suffix_array.search(np.array([*patterns, -1]))
        for start, low, high in zip(*spans)
        for position in suffix_array.order[low:high]
    }
    assert actual == {
        (start, length, position)
        for start in range(len(patterns))
        for length in range(1, len(patterns) - start + 1)
        for position in range(len(text))
        if text[position : position + length] == patterns[start : start + length]
    }


@pytest.mark.parametrize(
    "rows, items",
    [
        (EDGE_CASE_ROWS + OVERLAPPING_DOCS * 2, BENCHMARK_ITEMS * 2),
        ([], BENCHMARK_ITEMS),
        (OVERLAPPING_DOCS, []),
    ],
    ids=["odd", "empty", "no items"],
)
def test_finds_and_drops_contaminated_documents(spark, rows, items):
    docs_df = with_clashing_columns(make_corpus_df(spark, rows))
    benchmark_df = with_clashing_columns(make_corpus_df(spark, items, key="item_id"))
    expected = expected_contamination(rows, items)
    assert (
        collect_sorted_rows(find_contamination(docs_df, benchmark_df), *REPORT_COLUMNS)
        == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, shard_bytes=500)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id") == [
        row[:1] for row in expected if not row[-1]
    ]


def test_multi_block_benchmark_with_small_vocabulary(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefgh", k=rng.randrange(30))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcdefgh", k=rng.randrange(5, 9))))
        for item_id in range(20_000)
    ]
    result_df = find_contamination(
        make_corpus_df(spark, rows),
        make_corpus_df(spark, items, key="item_id"),
        OverlapConfig(6),
        400,
    )
    assert collect_sorted_rows(result_df, *REPORT_COLUMNS) == expected_contamination(
        rows, items, 6
    )


def test_matches_are_maximal(spark):
    docs_df = make_corpus_df(spark, OVERLAPPING_DOCS)
    benchmark_df = make_corpus_df(spark, BENCHMARK_ITEMS, key="item_id")
    actual = collect_sorted_rows(
        find_contamination(docs_df, benchmark_df),
        "doc_id",
        "contaminated",
        "matches.start",
        "matches.n_words",
    )
    assert actual == [
        (20, True, [30], [27]),
        (21, False, [], []),
        (22, False, [], []),
        (23, True, [247], [13]),
        (24, False, [248], [13]),
        (25, True, [0, 4], [2, 2]),
    ]
    longest_matches_df = find_longest_matches(
        docs_df, benchmark_df, min_words=12, shard_bytes=1
    ).filter("item_id = '9'")
    assert collect_sorted_rows(
        longest_matches_df, "item_start", "n_words", "doc_id", "start"
    ) == [
        (0, 12, 21, 0),
        *((start, 30 - start, 20, 27 + start) for start in range(3, 19)),
        (27, 13, 24, 248),
        (28, 12, 24, 249),
    ]


def test_benchmark_overlap_matches_reference_on_sample(spark, sample_dir):
    reference_rows = expected_contamination(
        read_sample_rows(sample_dir),
        read_sample_rows(sample_dir, "benchmark", ("item_id", "text")),
    )
    expected = [
        (
            *row[:3],
            len(row[3]),
            hashlib.sha256(",".join(row[3]).encode()).hexdigest(),
            row[4],
        )
        for row in reference_rows
    ]
    assert [
        row[:6]
        for row in collect_sorted_rows(queries.benchmark_overlap(spark, sample_dir))
    ] == expected
    assert any(row[-1] for row in expected)
