"""Queries that run each corpus operator on a full table in a data directory, using our training settings.

Results include checksums of the ids, spans and texts, so that two runs can be compared without storing the data.
Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
)

from lakewright.llm import chat, packing, quality, secret_scan, warc
from lakewright.llm.decontamination import find_contamination
from lakewright.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from lakewright.llm.passages import find_repeated_passages
from lakewright.llm.tables import read_table
from lakewright.llm.token_counts import count_tokens
from lakewright.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from lakewright.llm.tokens import Encoder
from lakewright.workspace import scratch_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
PACKED_END_ID = 0
STREAM_END_ID = 2
TOKEN_LIMIT = 512


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as Arrow token files, then read them back and summarize each document."""
    output_dir = scratch_folder(spark, "tokens")
    layout = TokenFileLayout(STREAM_END_ID, sequence_length=SEQUENCE_LENGTH)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        Encoder.named(TRAINING_TOKENIZER),
        layout,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts and span digest for the base rules, and its spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passages, their sources, and the number of words that deduplication removes.

    A source is a document with a lower id or the document itself. ``shares_passage`` is also true for source
    documents, which keep their first copy.
    """
    docs = read_table(spark, data_dir, "documents")
    passages = find_repeated_passages(docs)
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    passages_by_doc = passages.withColumn("n_new_words", n_new_words).groupBy("doc_id")
    passages_by_doc = passages_by_doc.agg(
        F.sum("n_new_words").alias("n_removed_words"),
        sort_array(
            collect_list(struct("start", "end", "source_id", "source_start"))
        ).alias("passages"),
    )
    sources = passages.select(
        col("source_id").alias("doc_id"), lit(True).alias("is_source")
    ).distinct()
    passages_or_empty = coalesce("passages", array())
    return (
        docs.join(passages_by_doc, "doc_id", "left")
        .join(sources, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("is_source", col("passages").isNotNull()).alias("shares_passage"),
            coalesce("n_removed_words", lit(0)).alias("n_removed_words"),
            sort_array(array_distinct(passages_or_empty["source_id"])).alias(
                "source_doc_ids"
            ),
            passages_or_empty.alias("passages"),
        )
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    encoder = Encoder.named(TRAINING_TOKENIZER)
    chunks = packing.chunk_documents(docs, encoder, PACKED_END_ID, SEQUENCE_LENGTH)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using a line model fitted to the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    return quality.evaluate_quality(
        docs, quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, matched items and match positions."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.n_words"), lit(0)).alias("longest_match"),
        "matches",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, starting from an empty cache."""
    docs = read_table(spark, data_dir, "documents")
    encoder = Encoder.named(COUNTING_TOKENIZER)
    counts = count_tokens(docs, encoder, scratch_folder(spark, "token-counts")).counts
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads, then read it back and summarize each record."""
    archive_dir = scratch_folder(spark, "archive")
    warc.archive_pages(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )

    def parse_page_id(col_name: str) -> Column:
        return regexp_extract(
            col_name, rf"^{warc.PAGE_ID_PREFIX}(-?\d+)>$", 1
        ).try_cast("bigint")

    def read_records(
        record_type: str, size_source_col: str, n_bytes: Column
    ) -> DataFrame:
        columns = [
            "record_id",
            "record_type",
            "refers_to",
            "payload_digest",
            size_source_col,
        ]
        return warc.read_warc(
            spark, archive_dir, columns, col("record_type") == record_type
        ).select(
            parse_page_id("record_id").alias("page_id"),
            n_bytes.cast("bigint").alias("payload_bytes"),
            substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            parse_page_id("refers_to").alias("refers_to"),
        )

    responses = read_records("response", "payload", length("payload"))
    return responses.union(
        read_records("revisit", "payload_length", col("payload_length"))
    )


def audit_chat(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the output to recover their turns and the text included in the loss.

    Turns are parsed and counted individually. Only the two texts to be hashed are collected per conversation.
    """
    template = chat.ChatTemplate()
    formatted = array_join("segments.text", "")
    loss_segments = F.filter("segments", lambda segment: segment.loss)
    parsed_cols = {
        "turns": template.parsed(formatted),
        "trained": chat.unescape(array_join(loss_segments["text"], "")),
    }
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )

    def hash_in_turn_order(text: Column) -> Column:
        return sha2(array_join(chat.collect_in_turn_order(text), ""), 256)

    return chat.aggregate_conversations(
        turns,
        template,
        parsed_cols,
        F.sum(size("turns")).alias("n_turns"),
        hash_in_turn_order(array_join(lines, "")).alias("turns_sha256"),
        F.sum(length("trained")).alias("loss_chars"),
        hash_in_turn_order(col("trained")).alias("loss_sha256"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )
