"""Synthetic test corpora and plain Python reference implementations of the operators."""

import os
import random
import re
import string
from collections.abc import Iterable
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

Rows = list[tuple[int | None, str | None]]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with the operators' own columns or require quoting.
CLASHING_NAMES = (
    *(
        "row",
        "c0",
        "c1",
        "digest",
        "node",
        "size",
        "bucket",
        "count",
        "kept",
        "n_words",
        "n_tokens",
        "start",
        "end",
    ),
    *(
        "spans",
        "to_try",
        "passed",
        "ids",
        "length",
        "offset",
        "source_id",
        "block",
        "position",
        "payload",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int, words_per_line: int = 20) -> str:
    """Generate sentences of random words. Different seeds have almost no words in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulmnrstkzé", k=rng.randint(4, 8)))
        for _ in range(n_words)
    ]
    lines = (
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line}." for line in lines)


def replace_words(text: str, *positions: int, tag: str = "changed") -> str:
    """Replace the words at the given positions and return ``text`` as a single line."""
    return " ".join(
        f"{tag}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "naïve  ÉCOLE İß 漢字 😀 é ́ it's \x00 \x1c x y 　 <|endoftext|> # end "),
    (6, generate_text(6, 120)),
    (6, generate_text(6, 120)),
    (7, generate_text(6, 120)),
    (None, generate_text(8, 70)),
    (-(2**63), generate_text(9, 60)),
    (2**63 - 1, "again " * 3000),
    (10, generate_text(10, 330_000, 5000)),
]


def make_corpus_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    n_partitions: int = 2,
    key: str = "doc_id",
) -> DataFrame:
    rows = list(rows)
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]],
        pa.schema({key: "int64", "text": "string"}),
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *(lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns),
        "*",
    )


def read_sample_rows(
    data_dir: str, table: str = "documents", columns: Iterable[str] = ("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with ``in_order``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, repr(row)))


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(name)))


@cache
def library_ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, width: int) -> list[tuple[str, ...]]:
    words = words_of(ascii_lower(text))
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]


def brute_force_groups(rows: Rows, width: int) -> list[tuple]:
    """Compute ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` using all-pairs Jaccard similarity."""
    shingle_sets = [set(map(hash, make_shingles(text, width))) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(
        [i for i, row in enumerate(rows) if shingle_sets[i] and row[0] is not None], 2
    ):
        sizes = len(shingle_sets[left]), len(shingle_sets[right])
        if groups[left] is not groups[right] and 5 * min(sizes) >= 4 * max(sizes):
            n_shared = len(shingle_sets[left] & shingle_sets[right])
            if 5 * n_shared >= 4 * (sum(sizes) - n_shared):
                merged = groups[left] | groups[right]
                for member in merged:
                    groups[member] = merged
    min_ids = [min(rows[member][0] for member in group) for group in groups]
    return in_order(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )
