import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import struct

from lakewright.llm import near_duplicates, queries
from lakewright.llm.minhash import LshBands
from lakewright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    brute_force_groups,
    make_corpus_df,
    replace_words,
    in_order,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    with_clashing_columns,
)

WORDS = generate_text(30, 104, 200).split()
BOUNDARY_ROWS = [
    (20, "one"),
    (21, "one two"),
    (22, "É"),
    (23, "é"),
    (30, " ".join(WORDS)),
    (31, "\n".join(WORDS[:84])),
    (32, " ".join(WORDS[21:])),
    (33, EDGE_CASE_ROWS[-1][1] + " with another end"),
    (None, generate_text(6, 120)),
]


def make_near_duplicate_clusters() -> list[tuple]:
    """Generate text variants near the similarity threshold, plus a chain of overlapping sliding-window texts."""
    rng = random.Random(0)
    chain_words = generate_text(50, 400).split()
    texts = [
        replace_words(
            generate_text(i % 3, 70), *rng.sample(range(70), rng.randint(1, 3))
        )
        for i in range(240)
    ]
    texts += [
        f"{generate_text(40, 80)} {generate_text(1000 + i, rng.randint(5, 40))}"
        for i in range(80)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize("size", [10, 100, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    bands = LshBands()
    estimates = []
    for _ in range(300):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        sets = [np.sort(union[size // 10 :]), np.sort(union[: -size // 10])]
        estimates.append(np.mean(bands.signature(sets[0]) == bands.signature(sets[1])))
        assert np.equal(*bands.buckets(sets)).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + BOUNDARY_ROWS, []], ids=["odd", "empty"]
)
def test_groups_match_brute_force(spark, rows):
    assert collect_sorted_rows(
        find_near_duplicates(with_clashing_columns(make_corpus_df(spark, rows)))
    ) == brute_force_groups(rows, 5)


def test_block_join_emits_each_cross_component_pair_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 4)
    components = [0] * 9 + [9] * 3 + [12, 13]
    rows = [(1, node, component) for node, component in enumerate(components)] + [
        (2, 0, 0),
        (2, 1, 0),
    ]
    entries_df = spark.createDataFrame(
        rows, "bucket bigint, node bigint, component bigint"
    )
    pairs_df = near_duplicates._join_across_components(
        entries_df, struct("node", "component")
    )
    actual = sorted(
        tuple(sorted(pair)) for pair in pairs_df.select("node", "other.node").collect()
    )
    assert actual == [
        pair for pair in combinations(range(len(components)), 2) if pair[1] >= 9
    ]
    assert pairs_df.select("block").distinct().count() > 1


def test_finds_edges_missed_by_star_pairing(spark, shuffled_joins, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    rows = make_near_duplicate_clusters()
    assert collect_sorted_rows(
        find_near_duplicates(make_corpus_df(spark, rows))
    ) == brute_force_groups(rows, 5)


def test_large_groups_generate_few_candidate_pairs(spark, monkeypatch):
    original_confirm = near_duplicates._SimilarityGraph.confirm
    candidate_counts = []

    def confirm_spy(graph, candidates):
        candidate_counts.append(
            candidates.select("node", "neighbour").distinct().count()
        )
        original_confirm(graph, candidates)

    monkeypatch.setattr(near_duplicates._SimilarityGraph, "confirm", confirm_spy)
    exact_copies = [generate_text(1, 100)] * 1000
    near_copies = [
        replace_words(generate_text(2, 200), i % 200, tag=f"v{i}") for i in range(1000)
    ]
    templated_texts = [
        f"{generate_text(3, 100)} {generate_text(1000 + i, 16)}" for i in range(1000)
    ]
    result_df = find_near_duplicates(
        make_corpus_df(spark, enumerate(exact_copies + near_copies + templated_texts))
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [0] * 1000 + [
        1000
    ] * 1000 + list(range(2000, 3000))
    assert sum(candidate_counts) < 10 * 2000


def test_deduplication_keeps_one_document_per_group(spark):
    docs_df = with_clashing_columns(
        make_corpus_df(spark, EDGE_CASE_ROWS[:-1] + BOUNDARY_ROWS[:-2])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        (*row, "node")
        for row in EDGE_CASE_ROWS[:-1] + BOUNDARY_ROWS[:-2]
        if row[0] not in (7, 20, 31)
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "node") == in_order(
        expected
    )


def test_groups_match_brute_force_on_sample(spark, sample_dir):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_groups(read_sample_rows(sample_dir), 4)
