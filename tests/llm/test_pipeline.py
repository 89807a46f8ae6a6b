from functools import partial

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lakewright.llm.queries import TRAINING_TOKENIZER
from lakewright.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_words,
    library_ids,
    pack_ids,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

BENCHMARK_QUESTION = generate_text(100, 30)
# The password is a dummy test value.
SYNTHETIC_DOCS = {
    1: generate_text(1, 200),
    2: generate_text(2, 20),
    3: generate_text(3, 200).replace(" ", "### "),
    4: generate_text(1, 200),
    5: replace_words(generate_text(1, 200), 90),
    6: f"{generate_text(6, 200)} {BENCHMARK_QUESTION}",
    7: f"{generate_text(7, 200)} password: made-up-word",
    8: f"{generate_text(8, 900)} {BENCHMARK_QUESTION}",
    9: None,
}


def write_corpus(spark, output_dir, texts: dict) -> str:
    documents = [
        (doc_id, text, "en", "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    for name, rows in {
        "documents": documents,
        "labels": [],
        "benchmark": [(0, BENCHMARK_QUESTION)],
    }.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), SYNTHETIC_DOCS)


def test_each_stage_removes_expected_content(spark, corpus_dir, monkeypatch):
    stage_inputs = []

    def stage_spy(stage, spark, docs_df, data_dir):
        stage_inputs.append(collect_sorted_rows(docs_df))
        return stage(spark, docs_df, data_dir)

    stages = [
        (name, partial(stage_spy, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks_df = corpus_pipeline.run(spark, corpus_dir)
    kept_ids_by_stage = [[row[0] for row in rows] for rows in stage_inputs[1:]]
    assert kept_ids_by_stage == [[1, 4, 5, 6, 7, 8], [1, 6, 7, 8], [1, 7, 8], [1, 7, 8]]

    expected_texts = {
        1: SYNTHETIC_DOCS[1],
        7: f"{generate_text(7, 200)} password: [REDACTED]",
        8: SYNTHETIC_DOCS[8],
    }
    assert stage_inputs[4] == [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in expected_texts.items()
    ]
    packed_rows = collect_sorted_rows(chunks_df, "doc_id", "piece", "ids")
    for expected_id, text in expected_texts.items():
        ids = b"".join(
            chunk for doc_id, _, chunk in packed_rows if doc_id == expected_id
        )
        assert ids == pack_ids([*library_ids(TRAINING_TOKENIZER, text), 0])


@pytest.mark.parametrize("number, n_rows", [(0, 6), (1, 10), (2, 12), (3, 12), (4, 12)])
def test_each_stage_handles_edge_case_rows_and_clashing_columns(
    spark, corpus_dir, number, n_rows
):
    docs_df = with_clashing_columns(make_corpus_df(spark, EDGE_CASE_ROWS)).withColumn(
        "n_chars", lit(None).cast("bigint")
    )
    result_df = corpus_pipeline.STAGES[number][1](spark, docs_df, corpus_dir)
    if number < 4:
        assert result_df.dtypes == docs_df.dtypes
    assert (
        result_df if number < 4 else result_df.filter("piece = 0")
    ).count() == n_rows


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).count() == 0
