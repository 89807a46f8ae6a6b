"""Fetch a table of JSON endpoints on the executors and persist the responses."""

import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    max_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lakewright.operators.dedup import top_n_per_group, deduplicate_by_max
from lakewright.sources.files import Folder
from lakewright.sources.sinks import append_parquet, read_parquet
from lakewright.workspace import materialized, observe_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of responses a task holds in memory at once.
REQUEST_BATCH_SIZE = 256

_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "attempts": pa.int32(),
        "outcome": pa.string(),
        "response_id": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "next_attempt": pa.int32(),
    }
)

Request = dict[str, Any]


class Answer(NamedTuple):
    """The response to a request. ``http_status`` is ``None`` if no response arrived before the timeout."""

    http_status: int | None = None
    body: str | None = None
    response_id: int | None = None


@dataclass(frozen=True)
class RetryPolicy:
    """Request timeout and retry settings. The delay is multiplied by ``backoff`` after each retry."""

    timeout_seconds: float = 30.0
    retries: int = 1
    wait_seconds: float = 180.0
    backoff: float = 1.0

    def waits(self) -> list[float]:
        return [
            self.wait_seconds * self.backoff**retry for retry in range(self.retries)
        ]


class Transport(NamedTuple):
    """A pluggable backend for sending requests.

    ``prepare`` may repartition an attempt's requests and add columns. ``send`` runs on the executors:
    it takes a batch of request rows, the zero-based attempt number and the timeout, and returns one
    response per request, or ``None`` if the attempt cannot be made.
    """

    prepare: Callable[[DataFrame, int], DataFrame]
    send: Callable[[list[Request], int, float], list[Answer | None]]


def http_get(url: str, timeout: float, headers: dict[str, str]) -> Answer:
    """Send a GET request, using the send time in epoch nanoseconds as the ``response_id``."""
    empty_response = Answer(response_id=time.time_ns())
    if not url.lower().startswith(("http://", "https://")):
        return empty_response
    try:
        with urllib.request.urlopen(
            urllib.request.Request(url, headers=headers), timeout=timeout
        ) as response:
            return empty_response._replace(
                http_status=response.status,
                body=response.read().decode(errors="replace"),
            )
    except urllib.error.HTTPError as error:
        return empty_response._replace(http_status=error.code)
    except (OSError, HTTPException, ValueError):
        return empty_response


def http_transport(
    num_partitions: int = 8, connections: int = 4, headers: dict[str, str] | None = None
) -> Transport:
    """Create an HTTP transport with at most ``num_partitions * connections`` concurrent GET requests."""

    def send(
        requests: list[Request], attempt: int, timeout: float
    ) -> list[Answer | None]:
        with ThreadPoolExecutor(connections) as pool:
            return list(
                pool.map(
                    lambda request: http_get(request["url"], timeout, headers or {}),
                    requests,
                )
            )

    return Transport(
        lambda requests, attempt: requests.repartition(
            num_partitions, *requests.columns
        ),
        send,
    )


def recorded_transport(recordings: DataFrame, keys: Sequence[str]) -> Transport:
    """Create an offline transport that replays one recorded response per attempt, in ``response_id`` order."""

    def prepare(requests: DataFrame, attempt: int) -> DataFrame:
        matched_df = recordings.join(requests, list(keys), "left_semi")
        attempt_df = top_n_per_group(
            matched_df, keys, ["response_id"], attempt + 1
        ).where(col("place") == attempt + 1)
        return requests.join(
            attempt_df.select(*keys, struct(*Answer._fields).alias("recorded")),
            list(keys),
            "left",
        )

    def send(
        requests: list[Request], attempt: int, timeout: float
    ) -> list[Answer | None]:
        fallback = None if attempt else Answer()
        return [
            Answer(**request["recorded"]) if request["recorded"] else fallback
            for request in requests
        ]

    return Transport(prepare, send)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def classify_response(response: Answer) -> str:
    """Classify a response as ``timeout``, ``http_error``, ``bad_json`` or ``ok``."""
    if response.http_status is None:
        return "timeout"
    if response.http_status >= 400:
        return "http_error"
    try:
        json.loads(response.body or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return "bad_json"
    return "ok"


def _build_results(
    responses: list[Answer | None], attempt: int, policy: RetryPolicy
) -> Iterator[dict[str, Any]]:
    """Yield result rows, keeping the body only on success. Skipped attempts have no outcome and are not retried."""
    for response in responses:
        if response is None:
            yield {}
        elif (outcome := classify_response(response)) == "ok":
            yield {**response._asdict(), "attempts": attempt + 1, "outcome": outcome}
        else:
            retry = {"next_attempt": attempt + 1} if attempt < policy.retries else {}
            yield {
                **response._asdict(),
                "attempts": attempt + 1,
                "outcome": outcome,
                "body": None,
                **retry,
            }


def _result_schema(requests: DataFrame) -> StructType:
    return StructType([*requests.schema, *from_arrow_schema(_RESULT_ARROW_SCHEMA)])


def fetch(
    requests: DataFrame, transport: Transport, policy: RetryPolicy, attempt: int
) -> DataFrame:
    """Request each row's ``url`` once. Failures are returned as result rows and do not fail the job."""
    keys, send = requests.columns, transport.send

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, REQUEST_BATCH_SIZE):
                chunk = batch.slice(start, REQUEST_BATCH_SIZE)
                responses = send(chunk.to_pylist(), attempt, policy.timeout_seconds)
                results = pa.RecordBatch.from_pylist(
                    list(_build_results(responses, attempt, policy)),
                    _RESULT_ARROW_SCHEMA,
                )
                yield pa.record_batch(
                    [*chunk.select(keys).columns, *results.columns],
                    [*keys, *_RESULT_ARROW_SCHEMA.names],
                )

    return transport.prepare(requests, attempt).mapInArrow(
        fetch_batches, _result_schema(requests)
    )


def fetch_with_retries(
    requests: DataFrame, folder: str, transport: Transport, policy: RetryPolicy
) -> DataFrame:
    """Write the responses to distinct ``requests`` to ``folder`` and return the latest result per request.

    After writing all first attempts, the job waits once, with no tasks running, and retries the failures.
    The folder acts as a cache: successful requests are never resent, requests from an interrupted run resume
    at their next attempt, and requests that exhausted their retries start over. Downstream steps read the
    stored responses, so recomputing them puts no load on the source.
    """
    spark = requests.sparkSession
    keys = requests.columns
    schema = _result_schema(requests).add("fetched_at", "timestamp")
    is_first_run = not Folder(spark, folder).exists()

    def read_results() -> DataFrame:
        return read_parquet(spark, folder, schema)

    def get_next_attempts() -> DataFrame:
        next_attempt = when(col("outcome") == "ok", -1).otherwise(col("next_attempt"))
        states = (
            read_results()
            .groupBy(*keys)
            .agg(max_by(next_attempt, "fetched_at").alias("next_attempt"))
        )
        return requests.join(states, keys, "left").na.fill(0, "next_attempt")

    for attempt, delay in enumerate([0.0, *policy.waits()]):
        pending_requests, observation = observe_metrics(
            get_next_attempts().where(col("next_attempt") >= attempt),
            n_open=count("*"),
            n_due=count_if(col("next_attempt") == attempt),
        )
        with materialized(pending_requests) as pending_requests:
            if not observation.get["n_open"]:
                break
            if observation.get["n_due"]:
                time.sleep(delay)
                due_requests = pending_requests.where(
                    col("next_attempt") == attempt
                ).select(*keys)
                results = fetch(due_requests, transport, policy, attempt)
                append_parquet(
                    results.withColumn("fetched_at", current_timestamp()), folder
                )

    results = read_results().drop("next_attempt")
    if not is_first_run:
        results = results.join(requests, keys, "left_semi")
    succeeded = results.where(col("outcome") == "ok")
    failed = results.where(col("outcome") != "ok").join(
        succeeded.select(*keys), keys, "left_anti"
    )
    return succeeded.unionByName(deduplicate_by_max(failed, keys, ["fetched_at"])).drop(
        "fetched_at"
    )
