import json
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower
from tokenizers import Tokenizer

from lakewright.errors import TableMismatchError
from lakewright.llm import queries, tokens
from lakewright.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from lakewright.llm.token_counts import count_tokens
from lakewright.llm.token_files import (
    TokenFileLayout,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from lakewright.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    in_order,
    library_ids,
    pack_ids,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    tokenizer_path,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0 ᠎  　̸́'sAΣİя漢1.<",
    "'ll",
    "ß",
    "É",
    "ÿ",
    ",",
    "!",
    "<|endoftext|>",
    " the",
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
    max_size=5,
)


def split(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = Encoder.named(name)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def assert_matches_reference(texts):
        expected = [[*library_ids(name, text), 7] for text in texts]
        assert split(*encoder.encode(pa.array(texts, pa.string()), 7)) == expected

    assert_matches_reference()
    assert len(encoder._memo) > 0


def test_encoder_cache_respects_size_limit_without_changing_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 3000)
    encoder = Encoder.named(COUNTING_TOKENIZER)
    for text in [generate_text(1, 50), generate_text(2, 50), generate_text(1, 80)]:
        assert split(*encoder.encode(pa.array([text]))) == [
            library_ids(COUNTING_TOKENIZER, text)
        ]
    assert 0 < encoder._memo.nbytes <= 3000


def test_cross_word_normalizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(tokenizer_path(COUNTING_TOKENIZER).read_text())
    tokenizer_config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "ice cream"},
        "content": "gelato",
    }
    (tmp_path / "changed.json").write_text(json.dumps(tokenizer_config))
    encoder = Encoder(tmp_path / "changed.json")
    expected = (
        Tokenizer.from_str(json.dumps(tokenizer_config)).encode("more ice cream").ids
    )
    assert split(*encoder.encode(pa.array(["more ice cream"]))) == [expected]
    assert encoder.version != Encoder.named(COUNTING_TOKENIZER).version


def expected_token_layout(rows) -> list[tuple]:
    expected, offset = [], 0
    for doc_id, text in in_order(rows):
        ids = [*library_ids(TRAINING_TOKENIZER, text), 2]
        expected.append((doc_id, offset, len(ids), pack_ids(ids)))
        offset += len(ids)
    return expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_files_round_trip_all_documents(spark, tmp_path, as_if_large, rows):
    output_dir = str(tmp_path / "a folder")
    layout = TokenFileLayout(2, sequence_length=500, sequences_per_batch=3)
    write_token_files(
        with_clashing_columns(make_corpus_df(spark, rows)),
        output_dir,
        Encoder.named(TRAINING_TOKENIZER),
        layout,
    )
    expected = expected_token_layout(rows)
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == in_order(
        expected
    )

    sequences = list(TokenSequences(output_dir))
    assert all(len(ids) == len(mask) == 500 for ids, mask in sequences)
    unmasked = b"".join(
        pack_ids(ids.filter(mask).to_pylist()) for ids, mask in sequences
    )
    assert unmasked == b"".join(row[3] for row in expected)


def test_sequence_reads_are_zero_copy_and_ignore_orphan_files(spark, tmp_path):
    docs_df = make_corpus_df(spark, [(1, generate_text(1, 20_000))])
    encoder = Encoder.named(TRAINING_TOKENIZER)
    (tmp_path / "shard-000000-lost.tokens.arrows").write_bytes(
        b"cut off by a lost executor"
    )
    write_token_files(
        docs_df, str(tmp_path), encoder, TokenFileLayout(2, sequences_per_batch=4)
    )
    sequences = TokenSequences(str(tmp_path))
    allocated_bytes = pa.total_allocated_bytes()
    ids, mask = sequences[9]
    assert pa.total_allocated_bytes() <= allocated_bytes
    assert ids.type == pa.uint16() and mask.true_count == 2048
    assert (
        ids.to_numpy().tolist()
        == library_ids(TRAINING_TOKENIZER, generate_text(1, 20_000))[
            9 * 2048 : 10 * 2048
        ]
    )
    assert sequences[-1][1].false_count > 0
    with pytest.raises(TableMismatchError):
        write_token_files(docs_df, str(tmp_path), encoder, TokenFileLayout(2))


def test_token_files_query_on_sample_data(spark, sample_dir):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_token_layout(read_sample_rows(sample_dir))
    ]
    assert collect_sorted_rows(queries.token_files(spark, sample_dir)) == expected


def expected_token_counts(rows) -> list[tuple]:
    return in_order(
        (doc_id, len((text or "").encode()), len(library_ids(COUNTING_TOKENIZER, text)))
        for doc_id, text in rows
    )


def test_only_distinct_cache_misses_are_encoded(spark, tmp_path):
    encoder = Encoder.named(COUNTING_TOKENIZER)
    extended_rows = [*EDGE_CASE_ROWS, (20, "new"), (21, "new"), (4, "same id")]
    for rows, n_encoded in [
        ([], 0),
        (EDGE_CASE_ROWS, 9),
        (extended_rows, 2),
        (extended_rows, 0),
    ]:
        result = count_tokens(
            with_clashing_columns(make_corpus_df(spark, rows)), encoder, str(tmp_path)
        )
        assert (collect_sorted_rows(result.counts), result.n_encoded) == (
            expected_token_counts(rows),
            n_encoded,
        )
    assert spark.read.parquet(str(tmp_path)).count() == 11


def test_count_cache_is_keyed_by_tokenizer_and_normalized_text(
    spark, tmp_path, shuffled_joins
):
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, "Zebra   CROSSING" if doc_id % 2 else "zebra   crossing")
            for doc_id in range(40)
        ],
    )
    for name in (COUNTING_TOKENIZER, TRAINING_TOKENIZER):
        result = count_tokens(docs_df, Encoder.named(name), str(tmp_path), lower)
        assert result.n_encoded == 1
        assert collect_sorted_rows(result.counts) == [
            (doc_id, 16, len(library_ids(name, "zebra   crossing")))
            for doc_id in range(40)
        ]


def test_token_counts_query_on_sample_data(spark, sample_dir):
    expected = [
        (*row, row[2] > 512)
        for row in expected_token_counts(read_sample_rows(sample_dir))
    ]
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == expected
