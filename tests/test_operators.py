"""Test row operators against brute-force results on skewed random data where one key holds a third of the rows."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, floor, lit, spark_partition_id, when

from lakewright.errors import IntegrityCheckError
from lakewright.operators import (
    checks,
    dedup,
    ordering,
    profiling,
    projection,
    quantiles,
    sequences,
    skew,
)
from lakewright.operators.similarity import find_single_edit_pairs
from lakewright.workspace import materialize
from tests.support import assert_same_rows, final_plan, records, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

_random = random.Random(7)
ROWS = [
    (
        _random.choice(
            ["hot", f"k{_random.randrange(5)}", f"k{_random.randrange(150)}"]
        ),
        ts,
        state,
    )
    for ts in _random.sample(range(-500, 500), 600)
    for state in _random.choices([None, 1, 2], [1, 6, 1])
]
ROWS_BY_KEY = {
    key: sorted((ts, state) for row_key, ts, state in ROWS if row_key == key)
    for key, _, _ in ROWS
}

# Cover one row per block, a few rows per block, and all rows in one block.
parametrize_block_widths = pytest.mark.parametrize("width", [1, 37, 10_000])


def block(width: int):
    return floor((col("at") + 500) / width)


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(spark.createDataFrame(ROWS, "key string, at int, state int"))


def test_deduplicate_by_max_keeps_whole_rows_and_ranks_nulls_lowest(rows):
    result_df = dedup.deduplicate_by_max(
        rows, ["key"], ["state", "at"], count("*").alias("n")
    )
    expected = {
        (key, *max(group, key=lambda row: (row[1] or 0, row[0])), len(group))
        for key, group in ROWS_BY_KEY.items()
    }
    assert set(to_sorted_tuples(result_df)) == expected


def test_collects_small_groups_and_truncates_large_groups_before_shuffle(rows):
    result_df = dedup.collect_small_groups(rows, ["key"], "at", 3)
    assert dict(to_sorted_tuples(result_df)) == {
        key: [ts for ts, _ in group]
        for key, group in ROWS_BY_KEY.items()
        if len(group) <= 3
    }
    assert "row_number(), 4, Partial" in final_plan(result_df)


@parametrize_block_widths
def test_finds_previous_and_next_rows_across_blocks(rows, width):
    lagged_df = sequences.with_previous(rows, "key", "at", block(width), ["at"])
    result_df = sequences.with_next(lagged_df, "key", "at", block(width), ["at"])
    padded_times = (
        [None, *(ts for ts, _ in group), None] for group in ROWS_BY_KEY.values()
    )
    expected = Counter(
        triple
        for times in padded_times
        for triple in zip(times, times[1:], times[2:], strict=False)
    )
    assert (
        Counter(
            to_sorted_tuples(
                result_df.select("previous.at", "at", "next.at").toDF("a", "b", "c")
            )
        )
        == expected
    )


@parametrize_block_widths
def test_merges_runs_across_blocks(rows, width):
    expected = Counter()
    for key, group in ROWS_BY_KEY.items():
        runs = [
            (state, [ts for ts, _ in run])
            for state, run in itertools.groupby(group, key=lambda row: row[1])
        ]
        end_times = [times[0] for _, times in runs[1:]]
        for (state, times), end_time in itertools.zip_longest(runs, end_times):
            expected[key, state, times[0], end_time, len(times)] += 1
    assert (
        Counter(
            to_sorted_tuples(
                sequences.runs(rows, "key", "at", block(width), col("state"))
            )
        )
        == expected
    )


@parametrize_block_widths
def test_as_of_join_returns_latest_version_at_or_before_event(spark, rows, width):
    events = [
        (key, ts)
        for key in ("hot", "hot", "k1", "k99", "unknown", None)
        for ts in range(-500, 500, 7)
    ]
    result_df = sequences.as_of(
        spark.createDataFrame(events, "key string, at int"),
        rows,
        "key",
        "at",
        block(width),
    )
    expected = Counter()
    for key, ts in events:
        states = [
            state for valid_from, state in ROWS_BY_KEY.get(key, []) if valid_from <= ts
        ]
        expected[key, ts, states[-1] if states else None] += 1
    assert Counter(to_sorted_tuples(result_df)) == expected


def test_describe_is_exact_for_groups_spanning_range_partitions(rows):
    value_expr = when(col("state").isNotNull(), floor(col("at") / 9) * 0.25 + 1e6)
    actual = records(quantiles.describe(rows, ["key"], value_expr))
    assert len(actual) == len(ROWS_BY_KEY)
    for key, n_values, *statistics in map(dict.values, actual):
        values = np.array(
            [
                ts // 9 * 0.25 + 1e6
                for ts, state in ROWS_BY_KEY[key]
                if state is not None
            ]
        )
        stddev = values.std(ddof=1) if len(values) > 1 else None
        expected = (
            [values.mean(), stddev, *np.percentile(values, range(0, 101, 25))]
            if len(values)
            else [None] * 7
        )
        assert n_values == len(values)
        assert statistics == [
            value if value is None else pytest.approx(value, rel=1e-9)
            for value in expected
        ]


def test_row_index_is_contiguous_across_balanced_range_partitions(rows):
    result_df = ordering.with_row_index(rows, ["key", "at"])
    assert sorted(to_sorted_tuples(result_df)) == [
        (index, *row) for index, row in enumerate(sorted(ROWS))
    ]
    partition_sizes = (
        ordering.materialize_range_partitions(rows, ["key", "at"])
        .groupBy("_range")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < len(ROWS) / 4


@pytest.mark.parametrize("total", [0, 3, 7, 10, 11])
def test_preview_returns_head_and_tail_without_duplicates(spark, total):
    expected_ids = sorted({*range(total)[:5], *range(total)[-5:]})
    assert to_sorted_tuples(ordering.preview(spark.range(total), ["id"])) == [
        (n, n, total) for n in expected_ids
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none"), (3, "three")], "state int, word string"
    )
    assert_same_rows(
        skew.lookup(rows, lookup_df, ["state"], how), rows.join(lookup_df, "state", how)
    )


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize(
    ("n_partitions", "is_small"), [(16, False), (16, True), (1, True)]
)
def test_lookup_distributes_hot_key_across_partitions(
    spark, monkeypatch, hot_key, n_partitions, is_small
):
    monkeypatch.setattr(skew, "_leaves_cores_idle", lambda df: is_small)
    skewed_key = when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
    # Rows in a single partition need distinct values to be redistributed. Across partitions they may be identical.
    value_expr = col("id") if n_partitions == 1 else lit(0)
    fact_df = spark.range(0, 24_000, 1, n_partitions).withColumns(
        {"value": value_expr, "id": skewed_key}
    )
    joined_df = skew.lookup(
        fact_df, spark.range(24_000).withColumn("twice", col("id") * 2), ["id"]
    )
    partition_sizes = [
        size
        for _, size in joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 24_000 * 0.3


def test_fits_broadcast_respects_threshold(rows, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1MB"})
    assert skew.fits_broadcast(rows)
    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert not skew.fits_broadcast(rows)


def test_finds_all_pairs_at_edit_distance_one(spark):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in itertools.product("añ🚲", repeat=size)
    ][::2]
    deletions = {
        word: {(pos, word[:pos] + word[pos + 1 :]) for pos in range(len(word))}
        for word in words
    }
    expected = {
        (n, m)
        for (n, short), (m, long) in itertools.combinations(enumerate(words), 2)
        if n % 2 == m % 2
        and (
            deletions[short] & deletions[long]
            or short in dict(deletions[long]).values()
        )
    }
    word_rows = [(n, n % 2 or None, word) for n, word in enumerate(words)]
    words_df = spark.createDataFrame(word_rows, "n int, kind int, word string")
    result_df = (
        find_single_edit_pairs(words_df, "n", "word", ["kind"])
        .select("left.n", "right.n")
        .toDF("a", "b")
    )
    assert to_sorted_tuples(result_df) == sorted(expected)


def test_predicate_rates_treats_null_conditions_as_false(rows):
    result_df = profiling.predicate_rates(
        rows, [], {"two": col("state") == 2, "never": lit(False)}
    )
    n_matches = sum(state == 2 for _, _, state in ROWS)
    assert to_sorted_tuples(result_df) == [
        ("never", 600, 0, 0.0),
        ("two", 600, n_matches, n_matches / 600),
    ]


def test_top_n_per_group_returns_highest_ranked_rows(rows):
    actual = defaultdict(list)
    for key, _, ts in to_sorted_tuples(
        dedup.top_n_per_group(rows, ["key"], [desc("at")], 2).select(
            "key", "place", "at"
        )
    ):
        actual[key].append(ts)
    assert actual == {
        key: [ts for ts, _ in group[:-3:-1]] for key, group in ROWS_BY_KEY.items()
    }


def test_parse_timestamp_is_noop_for_missing_column(rows):
    assert (
        projection.parse_timestamp_if_present(rows, "created_at", ["yyyy-M-d"]) is rows
    )


@pytest.mark.parametrize("members", [[1], [1, 2, 2], [1, 2, 3, 3], [1, 2, None]])
def test_integrity_check_rejects_missing_duplicate_or_null_dimension_keys(
    spark, members
):
    fact_df = spark.createDataFrame([(1,), (2,), (2,)], "sk bigint")
    checks.require_referential_integrity(fact_df, {"sk": fact_df.distinct()})
    with pytest.raises(IntegrityCheckError):
        checks.require_referential_integrity(
            fact_df,
            {"sk": spark.createDataFrame([(key,) for key in members], "sk bigint")},
        )
