"""Inverted index of byte trigrams, with Boolean queries that prefilter candidates for a regex search.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Both the index and the queries
lowercase A-Z, so one index supports rules regardless of case.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    try_element_at,
)

from lakewright.llm.tasks import Batches, corpus, map_batches, slice_batches
from lakewright.llm.words import LOWER_CASE, Texts, changes, list_array

# A subexpression that can match more strings than this is treated as matching anything, which only widens the query.
_MAX_EXACT_STRINGS = 16


class TrigramQuery(NamedTuple):
    """An AND or OR over ``terms``, each either a trigram encoded as a 24-bit integer or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[int]:
        return set().union(
            *(
                term.trigrams() if isinstance(term, TrigramQuery) else {term}
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    branches = frozenset(queries)
    if MATCH_ALL in branches:
        return MATCH_ALL
    non_redundant = frozenset(
        query
        for query in branches
        if not any(
            query.needs_all and other.needs_all and other.terms < query.terms
            for other in branches
        )
    )
    return (
        TrigramQuery(False, non_redundant)
        if len(non_redundant) > 1
        else next(iter(non_redundant))
    )


# Analysis result for a subexpression: the exact set of strings it matches, or a query that every match satisfies.
_MatchInfo = set[bytes] | TrigramQuery


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(
            True,
            frozenset(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2)),
        )
        for text in known
    )


def _analyze_char_class(members: list) -> _MatchInfo:
    ranges = [
        value if opcode.name == "RANGE" else (value, value) for opcode, value in members
    ]
    if any(opcode.name not in ("LITERAL", "RANGE") for opcode, _ in members):
        return MATCH_ALL
    if sum(last - first + 1 for first, last in ranges) > _MAX_EXACT_STRINGS:
        return MATCH_ALL
    code_points = (
        code_point for first, last in ranges for code_point in range(first, last + 1)
    )
    return {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }


def _analyze_concatenation(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    conjuncts, exact_strings = [], {b""}
    for part in parts:
        if isinstance(part, TrigramQuery):
            conjuncts += [exact_strings, part]
            exact_strings = {b""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(branch, TrigramQuery) for branch in branches):
        return _any_of(map(_as_query, branches))
    return set().union(*branches)


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _analyze_concatenation(
        _analyze_node(opcode, value) for opcode, value in nodes
    )


def _analyze_node(opcode, value) -> _MatchInfo:
    match opcode.name:
        case "LITERAL":
            return _analyze_char_class([(opcode, value)])
        case "IN":
            return _analyze_char_class(value)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {b""}
        case "SUBPATTERN" if not value[1] & re.UNICODE:
            return _analyze_sequence(value[3])
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats = value[0]
            max_repeats = value[1]
            body = _analyze_sequence(value[2])
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([body, {b""}])
            n_unrolled = min(min_repeats, 3)
            return _analyze_concatenation(
                [body] * n_unrolled + [MATCH_ALL] * (max_repeats > n_unrolled)
            )
    return MATCH_ALL


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match for ``pattern`` in ASCII mode.

    Returns ``MATCH_ALL`` if the pattern requires no trigrams.
    """
    return _as_query(_analyze_sequence(regex_syntax.parse(pattern, re.ASCII)))


def build_index(docs_df: DataFrame, only: Collection[int] | None = None) -> DataFrame:
    """Build posting lists (``segment``, ``trigram``, ``doc_ids``) for all trigrams, or for those in ``only``.

    A segment holds a few megabytes of whole documents, which bounds the posting list of even the most frequent
    trigram. Segment ids are assigned in processing order, so materialize the index before using it. Rows with a null
    id are dropped.
    """

    def build_postings(batches: Batches) -> Iterator[list]:
        is_indexed = np.full(1 << 24, only is None)
        is_indexed[list(only or ())] = True
        for segment_id, batch in enumerate(
            slice_batches(batches), TaskContext.get().partitionId() << 32
        ):
            texts = Texts(batch["text"])
            lowercased = np.frombuffer(
                texts.raw.translate(LOWER_CASE), np.uint8
            ).astype(np.int32)
            trigrams = lowercased[:-2] << 16 | lowercased[1:-1] << 8 | lowercased[2:]
            starts = np.flatnonzero(is_indexed[trigrams])
            rows = np.searchsorted(texts.bounds, starts, "right") - 1
            postings = np.sort(
                (trigrams[starts].astype(np.int64) << 32 | rows)[
                    starts + 3 <= texts.bounds[rows + 1]
                ]
            )
            postings = postings[changes(postings)]
            list_offsets = np.flatnonzero(changes(postings >> 32))
            doc_ids = list_array(
                batch["doc_id"].take(postings & 0xFFFFFFFF),
                np.append(list_offsets, len(postings)),
            )
            yield [
                np.full(len(list_offsets), segment_id),
                postings[list_offsets] >> 32,
                doc_ids,
            ]

    valid_df = corpus(docs_df).filter(col("doc_id").isNotNull())
    return map_batches(
        valid_df, build_postings, "segment bigint, trigram int, doc_ids array<bigint>"
    )


def _matching_doc_ids(term: TrigramQuery | int) -> Column:
    if not isinstance(term, TrigramQuery):
        return coalesce(
            try_element_at("postings", lit(term)), array().cast("array<bigint>")
        )
    return reduce(
        array_intersect if term.needs_all else array_union,
        map(_matching_doc_ids, term.terms),
    )


def search_index(index_df: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` that matches any of ``queries``, with the keys of the matching queries in ``passed``."""
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    segments_df = (
        index_df.filter(col("trigram").isin(sorted(query_trigrams)))
        .groupBy("segment")
        .agg(
            map_from_entries(collect_list(struct("trigram", "doc_ids"))).alias(
                "postings"
            )
        )
    )
    doc_ids_by_query = map_from_arrays(
        lit(list(queries)), array(*map(_matching_doc_ids, queries.values()))
    )
    return (
        segments_df.select(explode(doc_ids_by_query).alias("number", "doc_ids"))
        .select("number", explode("doc_ids").alias("doc_id"))
        .groupBy("doc_id")
        .agg(collect_set("number").alias("passed"))
    )
