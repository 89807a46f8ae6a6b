"""Detect and redact credentials, using a trigram index to select the candidate rules for each document."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    size,
    when,
)

from lakewright.llm.joins import MaterializedLookup, nest_rows, unnest_rows
from lakewright.llm.tasks import (
    Batches,
    corpus,
    map_slices,
    prepare_executors,
    slice_batches,
)
from lakewright.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)
from lakewright.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """A regex rule that detects one kind of secret.

    The secret is capture group ``group`` of each leftmost, non-overlapping match, and is ignored if it is shorter
    than ``min_length``.

    ``pattern`` is a Python regex in ASCII mode: ``(?i)``, ``\\w`` and ``\\b`` recognize only ASCII letters.
    If ``with_context`` is set, the full match is reported, such as a key and its value. Only the secret is redacted.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    with_context: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.with_context else (start, end)


# Values assigned to sensitive key names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        with_context=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a standard format: PEM keys, JSON Web Tokens, HTTP bearer tokens and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]{16,})", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@\[]+)@", group=1),
)
RULES = BASE_RULES + FORMAT_RULES

# No rule matches this marker as a secret.
MARKER = "[REDACTED]"


def _add_candidate_rules(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Add ``to_try``: the ids of the rules whose trigram query matches the row, plus those that cannot use the index."""
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    all_ids = lit(list(queries)).cast("array<int>")
    if not indexed_queries:
        return docs.withColumn("to_try", all_ids)
    if index is None:
        required_trigrams = set().union(
            *(query.trigrams() for query in indexed_queries.values())
        )
        index = materialize(build_index(docs, required_trigrams), "postings")
    candidates = MaterializedLookup(
        search_index(index, indexed_queries), "candidates", size("passed") + 4
    )
    unindexed_ids = array_except(all_ids, lit(list(indexed_queries)))
    rule_ids = coalesce(
        when(col("doc_id").isNull(), all_ids),
        concat(unindexed_ids, "passed"),
        unindexed_ids,
    )
    return candidates.onto(docs, ["doc_id"], "left").select(
        *docs.columns, rule_ids.alias("to_try")
    )


def _scan_batch(
    batch: pa.RecordBatch, rules: Sequence[Rule]
) -> Iterator[tuple[str | None, list[tuple]]]:
    """Yield each text with the sorted ``(start, rule_id, end)`` spans of its secrets."""
    for text, rule_ids in zip(batch["text"].to_pylist(), batch["to_try"].to_pylist()):
        yield text, sorted(
            (start, rule_id, end)
            for rule_id in rule_ids
            for start, end in rules[rule_id].spans(text or "")
        )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for every row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Spans are sorted by
    start, then by rule order; spans from different rules may overlap. To reuse a stored index, pass the ``build_index``
    output for these documents as ``index``. Otherwise, only the trigrams that the rules require are indexed.

    A null or empty text has no spans. Duplicate rows each get their own result, and a row with a null id is checked
    against all rules. Texts are scanned in full, other columns are ignored, and empty input returns no rows.
    """

    def find_spans(batch: pa.RecordBatch) -> list:
        spans_by_row = (spans for _, spans in _scan_batch(batch, rules))
        return [
            batch["doc_id"],
            [
                [(rules[rule_id].kind, start, end) for start, rule_id, end in spans]
                for spans in spans_by_row
            ],
        ]

    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return map_slices(
        _add_candidate_rules(corpus(docs), rules, index), find_spans, schema
    )


def _redact_spans(text: str, spans: list[tuple], marker: str) -> str:
    parts, cursor = [], 0
    for start, _, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    marker: str = MARKER,
) -> DataFrame:
    """Replace each secret with ``marker``, preserving all rows and columns.

    Overlapping secrets are replaced with a single marker. A null text stays null.
    """
    prepare_executors(docs.sparkSession)
    nested_docs = nest_rows(docs).withColumn("text", make_valid_utf8("text"))
    rules = [replace(rule, with_context=False) for rule in rules]

    def redact(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts = [
                _redact_spans(text, spans, marker) if spans else text
                for text, spans in _scan_batch(batch, rules)
            ]
            yield batch.drop_columns("to_try").set_column(
                1, "text", pa.array(texts, batch["text"].type)
            )

    return unnest_rows(
        _add_candidate_rules(nested_docs, rules, index).mapInArrow(
            redact, nested_docs.schema
        ),
        docs,
    )
