"""Tests for reading JSON, web feeds and replicas. No network or database is used; all payloads are synthetic."""

import io
import json
import urllib.error
import urllib.request
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from lakewright.sources import web
from lakewright.sources.documents import parse_documents
from lakewright.sources.replica import JdbcReplica, ParquetReplica, Period, extract
from lakewright.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    crash_in,
    final_plan,
    records,
    to_sorted_tuples,
)

MARCH = Period("sold_at", datetime(2024, 3, 1), datetime(2024, 4, 1))


def test_malformed_json_handling_matches_stdlib_json(spark):
    valid_json = r'{"n": -12, "skipped": [1.5e3, {"a": "\nñ"}, null], "inner": {"text": "x\"y", "flag": true}}'
    positions = range(len(valid_json) + 1)
    payloads = {
        valid_json[:pos] + char + valid_json[pos + n_replaced :]
        for pos in positions
        for char in "]},\"' 0"
        for n_replaced in (0, 1)
    }
    payloads |= {
        fragment
        for pos in positions
        for fragment in (
            valid_json[:pos],
            valid_json[pos:],
            valid_json[:pos] + valid_json[pos + 1 :],
        )
    }
    payloads |= {
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        f"{valid_json}]}}",
        "NaN",
        '{"n": Infinity}',
        "null",
        "7",
    }
    injection_suffixes = (
        '],"x":[1',
        ']},"x":{"y":[1',
        ']},"parts":{"a":[{}',
        '],"is_closed":true}',
        "]}}",
        '],"x":[]}}',
    )
    payloads |= {
        prefix + suffix for prefix in (valid_json, "7") for suffix in injection_suffixes
    }
    df = spark.createDataFrame([(text,) for text in payloads], "text string")
    parsed_rows = records(
        parse_documents(
            df, col("text"), "struct<n: bigint, inner: struct<text: string>>"
        )
    )
    assert len(parsed_rows) == len(payloads)
    for text, is_json, document in map(dict.values, parsed_rows):
        assert is_json == (web.classify_response(web.Answer(200, text)) == "ok"), text
        value = json.loads(text) if is_json else None
        if isinstance(value, dict):
            inner = {"text": value["inner"].get("text")} if "inner" in value else None
            assert document == {"n": value.get("n"), "inner": inner}, text
        else:
            assert document is None, text


def test_type_mismatch_nulls_only_affected_field(spark):
    df = spark.createDataFrame([('{"inner": [1], "n": 2}',), (None,)], "text string")
    parsed_df = parse_documents(
        df, col("text"), "struct<inner: struct<text: string>, n: bigint>"
    )
    assert set(to_sorted_tuples(parsed_df.select("is_json", "document.*"))) == {
        (True, None, 2),
        (False, None, None),
    }


def make_flaky_feeds(spark, n_feeds: int) -> tuple:
    """Return requests and a recorded transport where feed ``n`` returns HTTP 429 for its first ``n % 5`` attempts."""
    requests_df = spark.range(n_feeds).select(col("id").cast("string").alias("url"))
    responses_df = requests_df.withColumn(
        "response_id", explode(lit(list(range(5))).cast("array<bigint>"))
    )
    status = when(col("response_id") < col("url").cast("int") % 5, 429).otherwise(200)
    responses_df = responses_df.withColumns({"http_status": status, "body": lit("{}")})
    return requests_df, web.recorded_transport(responses_df, ["url"])


def test_batches_share_exponential_backoff_and_restart_skips_completed_attempts(
    spark, tmp_path, monkeypatch
):
    delays = []
    monkeypatch.setattr(web, "time", SimpleNamespace(sleep=delays.append))
    requests_df, transport = make_flaky_feeds(spark, 1_500)
    policy = web.RetryPolicy(retries=3, wait_seconds=1.0, backoff=2.0)
    with crash_in(web.time, "sleep", call=2):
        web.fetch_with_retries(requests_df, str(tmp_path), transport, policy)
    fetched_df = web.fetch_with_retries(requests_df, str(tmp_path), transport, policy)
    assert set(
        to_sorted_tuples(fetched_df.groupBy("attempts", "outcome", "body").count())
    ) == {
        *((attempts, "ok", "{}", 300) for attempts in (1, 2, 3, 4)),
        (4, "http_error", None, 300),
    }
    assert delays == [0.0, 1.0, 2.0, 4.0]
    assert spark.read.parquet(str(tmp_path)).count() == 1_500 + 1_200 + 900 + 600


@pytest.mark.parametrize(
    ("url", "status", "body"),
    [
        ("https://feed.example/good", 200, '"ñ"'),
        ("https://feed.example/busy", 503, None),
        ("https://feed.example/slow", None, None),
        ("file:///good", None, None),
    ],
)
def test_http_get_returns_failures_instead_of_raising(monkeypatch, url, status, body):
    class Response(io.BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        assert timeout == 30
        if request.full_url.endswith("busy"):
            raise urllib.error.HTTPError(url, 503, "busy", None, None)
        if request.full_url.endswith("slow"):
            raise TimeoutError
        return Response('"ñ"'.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert web.http_get(url, web.RetryPolicy().timeout_seconds, {})[:2] == (
        status,
        body,
    )


def test_restart_skips_successfully_fetched_urls(spark, tmp_path):
    requests_df = spark.createDataFrame([("a",), ("b",)], "url string")
    policy = web.RetryPolicy(wait_seconds=0)

    def fetch(*responses):
        responses_df = spark.createDataFrame(
            responses, "url string, response_id bigint, http_status int, body string"
        )
        fetched_df = web.fetch_with_retries(
            requests_df,
            str(tmp_path / "cache"),
            web.recorded_transport(responses_df, ["url"]),
            policy,
        )
        return set(to_sorted_tuples(fetched_df.select("url", "outcome", "body")))

    assert fetch(("a", 1, 200, " [1] ")) == {
        ("a", "ok", " [1] "),
        ("b", "timeout", None),
    }
    for _ in range(2):
        assert fetch(("a", 2, 200, "[2]"), ("b", 3, 200, "[3]")) == {
            ("a", "ok", " [1] "),
            ("b", "ok", "[3]"),
        }
    assert (
        spark.read.parquet(str(tmp_path / "cache"))
        .filter("outcome IS NOT NULL")
        .count()
        == 3
    )


def test_extract_pushes_down_projection_and_period_filter(spark, odd_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(
        extract(ParquetReplica(spark, odd_dir), "f2_transactions", ["txn_id"], MARCH)
    )
    assert (
        "GreaterThanOrEqual(sold_at,2024-03-01T00:00), LessThan(sold_at,2024-04-01T00:00)"
        in plan
    )
    assert "ReadSchema: struct<txn_id:bigint,sold_at:timestamp_ntz>" in plan


def test_jdbc_partition_predicates_cover_period_without_overlap(
    spark, sample_dir, monkeypatch
):
    def fake_jdbc(reader, url, table, predicates, properties):
        assert len(predicates) == 31
        matches = array_compact(
            array(*(when(expr(predicate), 1) for predicate in predicates))
        )
        return read_table(spark, sample_dir, table).withColumn("hit", explode(matches))

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    jdbc_replica = JdbcReplica(
        spark, "jdbc:postgresql://replica.example/f2", connections=31
    )
    replicas = (jdbc_replica, ParquetReplica(spark, sample_dir))
    assert_same_rows(
        *(
            extract(replica, "f2_transactions", ["txn_id"], MARCH)
            for replica in replicas
        )
    )
