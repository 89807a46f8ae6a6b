from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from lakewright.llm import queries
from lakewright.llm.line_crf import LineCrf
from lakewright.llm.quality import (
    PRIOR,
    drop_low_quality,
    fit_line_model,
    evaluate_quality,
)
from lakewright.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    in_order,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    with_clashing_columns,
    words_of,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BOUNDARY_ROWS = [
    (20, "a b\n\n \na b\r\na b\n \na b"),
    (21, "a b c a b\nc d A b c"),
    (22, "a b"),
    (23, "c a b"),
    (24, generate_text(24, 49)),
    (25, generate_text(25, 50)),
    (26, generate_text(26, 30) + " la" * 30),
    (27, generate_text(27, 30) + " la" * 31),
    (28, "\n\n#*$%&|<> é😀\n"),
]


def expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def path_scores(model: LineCrf, features: np.ndarray) -> dict[tuple, float]:
    return {
        labels: np.dot(labels, features @ model.weights)
        + model.transitions[labels[:-1], labels[1:]].sum()
        for labels in product((0, 1), repeat=len(features))
    }


def make_menu_text(seed: int, n_lines: int) -> str:
    return "\n".join(
        line.rstrip(".").replace(" ", " | ")
        for line in generate_text(seed, 8 * n_lines, 8).split("\n")
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(14, 3))
    bounds = np.array([0, 0, 1, 8, 8, 14])
    expected = []
    for start, end in [(0, 1), (1, 8), (8, 14)]:
        scores = path_scores(model, features[start:end])
        expected += max(scores, key=scores.get)
    assert model.decode(features, bounds).tolist() == expected


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    params = rng.normal(size=7)
    features = rng.normal(size=(3, 5, 3))
    labels = rng.integers(2, size=(3, 5))

    def compute_loss(params: np.ndarray) -> float:
        chain_scores = [
            path_scores(LineCrf(params[:3], params[3:].reshape(2, 2)), chain)
            for chain in features
        ]
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(true_labels)]
            for scores, true_labels in zip(chain_scores, labels)
        )

    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in np.eye(7) * 1e-6
    ]
    assert LineCrf(params[:3], params[3:].reshape(2, 2)).gradient(
        features, labels
    ) == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + BOUNDARY_ROWS, EDGE_CASE_ROWS[:3], []],
    ids=["odd", "blank", "empty"],
)
def test_computes_counts_and_drops_low_quality_documents(spark, rows):
    docs_df = with_clashing_columns(make_corpus_df(spark, rows))
    quality_df = evaluate_quality(docs_df)
    assert collect_sorted_rows(quality_df, *COUNT_COLUMNS) == in_order(
        expected_counts(*row) for row in rows
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()
    kept_ids = {
        doc_id
        for doc_id, is_kept in collect_sorted_rows(quality_df, "doc_id", "kept")
        if is_kept
    }
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "kept") == in_order(
        (*row, "kept") for row in rows if row[0] in kept_ids
    )


def test_filters_documents_by_content_share(spark):
    rows = [
        (
            1,
            f"{make_menu_text(1, 2)}\n\n{generate_text(2, 60)}\n{make_menu_text(3, 1)}",
        ),
        (2, f"{generate_text(4, 40)}\n{make_menu_text(5, 4)}"),
    ]
    actual = collect_sorted_rows(
        evaluate_quality(make_corpus_df(spark, rows)),
        "doc_id",
        "boilerplate_lines",
        "content_share",
        "kept",
    )
    assert actual == [
        (1, [0, 1, 6], 60 / 105, True),
        (2, [2, 3, 4, 5], 40 / 100, False),
    ]


def test_falls_back_to_prior_when_label_class_is_missing(spark):
    docs_df = make_corpus_df(spark, EDGE_CASE_ROWS[:-1])
    for rows in [[], [(6, 1), (7, None), (None, 0), (1, 0), (99, 0)]]:
        assert (
            fit_line_model(
                docs_df, spark.createDataFrame(rows, "doc_id bigint, quality int")
            )
            is PRIOR
        )


def test_fitted_model_is_accurate_on_held_out_documents(spark, sample_dir):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df, labels_df = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    quality_df = evaluate_quality(
        docs_df, fit_line_model(docs_df, labels_df.filter(~is_held_out))
    ).filter(~col("base_failed"))
    confusion_matrix = Counter(
        collect_sorted_rows(
            quality_df.join(labels_df.filter(is_held_out), "doc_id"), "quality", "kept"
        )
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]
        and confusion_matrix[0, False] >= 100
    )


def test_quality_counts_match_reference_on_sample(spark, sample_dir):
    expected = in_order(expected_counts(*row) for row in read_sample_rows(sample_dir))
    assert (
        collect_sorted_rows(queries.quality_report(spark, sample_dir), *COUNT_COLUMNS)
        == expected
    )
