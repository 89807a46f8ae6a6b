"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns, including any extra ones.
Empty input produces empty output, and no stage truncates long texts.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from lakewright.llm import packing, quality
from lakewright.llm.decontamination import drop_contaminated
from lakewright.llm.near_duplicates import drop_near_duplicates
from lakewright.llm.queries import PACKED_END_ID, SEQUENCE_LENGTH, TRAINING_TOKENIZER
from lakewright.llm.secret_scan import MARKER, redact_secrets
from lakewright.llm.tables import read_table
from lakewright.llm.tokens import Encoder
from lakewright.session import build_session
from lakewright.workspace import Scratch, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate. Null and empty texts count as too short.

    The filter depends only on the text, so duplicate rows and rows with a null ID get no special handling.
    """
    model = quality.fit_line_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping one row with the lowest ID per group.

    Rows with no words or a null ID are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap, including duplicate and null-ID rows. Keep rows with no words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars`` for redacted texts. All rows and nulls are preserved."""
    redacted = redact_secrets(docs)
    if ("n_chars", "bigint") not in docs.dtypes:
        return redacted
    new_length = when(col("text").contains(MARKER), length("text").cast("bigint"))
    return redacted.withColumn("n_chars", coalesce(new_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence.

    All rows are packed, including duplicate and null-ID rows. A null or empty text yields only the end token.
    """
    chunks = packing.chunk_documents(
        docs, Encoder.named(TRAINING_TOKENIZER), PACKED_END_ID, SEQUENCE_LENGTH
    )
    packed = packing.pack_chunks(chunks, SEQUENCE_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each result as Parquet in shared storage until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        previous_scratch = scratch
        scratch = Scratch(spark)
        with scratch_scope(spark):
            docs = scratch.store(stage(spark, docs, sf_dir))
        previous_scratch.release()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.tables)).write.parquet(
        arguments.output
    )
