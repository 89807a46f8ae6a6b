"""Token counting with a persistent cache keyed by text digest and tokenizer version."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, unhex, xxhash64

from lakewright.llm.joins import MaterializedLookup
from lakewright.llm.tasks import corpus, map_slices
from lakewright.llm.tokens import Encoder
from lakewright.operators.skew import lookup
from lakewright.sources.files import Folder
from lakewright.sources.tables import empty_table
from lakewright.workspace import materialize

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


class TokenCountResult(NamedTuple):
    counts: DataFrame
    n_encoded: int


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    if not Folder(spark, cache_path).exists():
        return empty_table(spark, _CACHE_SCHEMA)
    return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)


def count_tokens(
    docs_df: DataFrame,
    encoder: Encoder,
    cache_root: str,
    normalize: Callable[[Column], Column] | None = None,
) -> TokenCountResult:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, plus the number of distinct texts encoded.

    ``cache_root`` is a Parquet directory of counts keyed by tokenizer version and SHA-256 of the normalized text.
    Only digests are joined against it. For each cache miss, one document is re-read and its count is appended.
    Concurrent jobs may append the same count; entries are deduplicated on read.

    Null text is treated as empty and has 0 tokens. Byte-level tokenizers are sensitive to every other difference, so
    further normalization is opt-in through ``normalize``, and the counts then refer to the normalized text.
    Duplicate rows and rows with a null id each get a count. Text is never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    spark = docs_df.sparkSession
    cache_path = f"{cache_root.rstrip('/')}/tokenizer={encoder.version}"
    texts_df = corpus(docs_df)
    if normalize:
        texts_df = corpus(texts_df.withColumn("text", normalize(col("text"))))
    texts_df = texts_df.withColumn("digest", unhex(sha2("text", 256)))
    digests_df = materialize(
        texts_df.select(
            "doc_id", octet_length("text").cast("bigint").alias("n_bytes"), "digest"
        ),
        "digests",
    )

    row_key = xxhash64("doc_id", "digest").alias("row_key")
    distinct_df = digests_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    misses = MaterializedLookup(
        distinct_df.join(_read_cache(spark, cache_path), "digest", "anti").select(
            row_key
        ),
        "misses",
    )
    if misses.n_rows:
        encoder_bc = spark.sparkContext.broadcast(encoder)
        new_counts_df = map_slices(
            misses.onto(
                texts_df.select("digest", "text", row_key), ["row_key"], "semi"
            ),
            lambda batch: [
                batch["digest"],
                np.diff(encoder_bc.value.encode(batch["text"])[1]),
            ],
            _CACHE_SCHEMA,
        )
        new_counts_df.distinct().write.mode("append").parquet(cache_path)

    # Materialize the counts: AQE can split a skewed join against a stored table, but not against an aggregate.
    matched_df = _read_cache(spark, cache_path).join(distinct_df, "digest", "semi")
    counts_df = materialize(
        matched_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")), "counts"
    )
    return TokenCountResult(
        lookup(digests_df, counts_df, ["digest"]).select(
            "doc_id", "n_bytes", "n_tokens"
        ),
        misses.n_rows,
    )
