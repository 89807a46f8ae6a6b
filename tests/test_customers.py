"""Tests for customer matching. All people, contact details and API responses are synthetic."""

import json
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit

from lakewright.plans.customers import (
    crm_api,
    incremental,
    matching,
    queries,
    resolution,
)
from lakewright.plans.customers.contacts import CUSTOMER_TABLES, read_records
from lakewright.plans.customers.link_paths import find_link_paths
from lakewright.plans.customers.match_weights import MISSING, estimate_weights
from lakewright.plans.customers.queries import (
    customer_match_model,
    customer_match_weights,
)
from lakewright.plans.customers.sql import (
    CUSTOMER_LINK_PATHS,
    CUSTOMER_RESOLVE,
    EQUAL_EMAIL_VERDICTS,
)
from lakewright.sources.tables import read_tables
from lakewright.sources.web import RetryPolicy, recorded_transport
from tests.odd_rows import make_crm_event
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    records,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def test_placeholders_are_reported(spark, sample_dir, tmp_path):
    contacts = read_records(spark, sample_dir)
    same_email_contacts = (
        contacts.orderBy("record_key")
        .limit(21)
        .withColumn("email_key", lit("none@mail.example"))
    )
    resolved = resolution.resolve_customers(same_email_contacts, str(tmp_path))
    assert to_sorted_tuples(resolved.placeholders) == [
        ("email", "none@mail.example", 21)
    ]
    assert max(row["n_records"] for row in records(resolved.crosswalk)) < 21


def test_long_chain_of_transitive_matches_resolves_to_one_customer(spark, tmp_path):
    ids = [1000, *random.Random(4).sample(range(1001, 1400), 399)]
    chain = [
        {
            "customer_id": customer_id,
            "email": f"{n // 2}@chain.example",
            "phone": f"{(n + 1) // 2:010}",
        }
        for n, customer_id in enumerate(ids)
    ]
    paths = find_link_paths(
        read_records(spark, write_tables(tmp_path, f2_customers=chain))
    )
    actual = to_sorted_tuples(paths.select("hops", "record_key", "customer_unified_id"))
    assert actual == [
        (hops, f"f2:{customer_id}", "f2:1000") for hops, customer_id in enumerate(ids)
    ]


def test_link_paths_match_sql_when_customers_exceed_task_limit(spark, odd_dir):
    paths = find_link_paths(read_records(spark, odd_dir), records_per_task=0)
    assert_same_rows(paths, run_sql(CUSTOMER_LINK_PATHS, odd_dir))


@pytest.mark.parametrize("seed", [1, 2])
def test_incremental_resolution_matches_full_rebuild(spark, tmp_path, seed):
    rng = random.Random(seed)

    def make_random_contact() -> dict:
        """Return a random email and phone. Two phones occur near the placeholder threshold; other values are rare."""
        phone = rng.choices([0, 1, rng.randrange(2, 150)], [1, 1, 5])[0]
        return {"email": f"{rng.randrange(150)}@mail.example", "phone": f"{phone:010}"}

    events = [
        make_crm_event(
            n,
            f"C{rng.randrange(100)}",
            f"2024-01-0{rng.randint(1, 9)}",
            is_deleted=n % 7 == 0,
            **make_random_contact(),
        )
        for n in range(330)
    ]
    customers = [{"customer_id": n, **make_random_contact()} for n in range(60)]
    crosswalk_dir = str(tmp_path / "crosswalk")
    for n_events in (300, 315, 330):
        data_dir = write_tables(
            tmp_path / str(n_events),
            crm_events=events[:n_events],
            f2_customers=customers,
        )
        events_df, *other_dfs = read_tables(spark, data_dir, *CUSTOMER_TABLES)
        if n_events == 300:
            incremental.build_crosswalk(events_df, *other_dfs, crosswalk_dir)
        else:
            assert incremental.apply_events(
                events_df.where(col("event_id") >= n_events - 15), crosswalk_dir
            )
        expected = run_sql(CUSTOMER_RESOLVE, data_dir).select(
            ["record_key", "customer_unified_id"]
        )
        assert_same_rows(incremental.read_crosswalk(spark, crosswalk_dir), expected)

    mtimes_before = get_file_mtimes(crosswalk_dir)
    assert not incremental.apply_events(events_df, crosswalk_dir)
    assert get_file_mtimes(crosswalk_dir) == mtimes_before


def test_incremental_update_writes_only_changed_records(spark, tmp_path):
    customers = [
        {"customer_id": n, "email": f"{n // 2}@mail.example"} for n in range(400)
    ]
    events = [
        make_crm_event(1, "A", email="7@mail.example"),
        make_crm_event(2, "A", "2024-02-01", email="9@mail.example"),
    ]
    data_dir = write_tables(tmp_path, crm_events=events, f2_customers=customers)
    events_df, *other_dfs = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    crosswalk_dir = str(tmp_path / "crosswalk")
    assert (
        incremental.build_crosswalk(
            events_df.where("event_id = 1"), *other_dfs, crosswalk_dir
        ).n_written
        == 401
    )
    assert incremental.apply_events(events_df, crosswalk_dir) == 5


def test_fully_distributed_resolution_matches_sql(spark, odd_dir, tmp_path):
    resolved = resolution.resolve_customers(
        read_records(spark, odd_dir), str(tmp_path), links_per_task=0
    )
    assert_same_rows(resolved.crosswalk, run_sql(CUSTOMER_RESOLVE, odd_dir))


def read_review_tables(spark, data_dir):
    return read_tables(spark, data_dir, "match_reviews", "crm_events", "f2_customers")


def test_model_beats_email_baseline_on_holdout_set(spark, sample_dir):
    scored = matching.score_queue(*read_review_tables(spark, sample_dir), "2024-05-15")
    scores_with_labels = scored.scores.toArrow().join(
        run_sql(EQUAL_EMAIL_VERDICTS, sample_dir), "review_id"
    )
    holdout = scores_with_labels.filter(pc.field("role") == "test")
    actual, predicted, email_baseline = (
        holdout[name].to_numpy()
        for name in ("is_match", "predicted_match", "same_email")
    )
    assert len(actual) >= 100
    assert (predicted == actual).mean() > max((email_baseline == actual).mean(), 0.9)
    true_positives = (predicted & actual).sum()
    expected = (
        len(actual),
        (predicted == actual).mean(),
        true_positives / predicted.sum(),
        true_positives / actual.sum(),
    )
    assert scored.evaluation == pytest.approx(expected)


def test_scores_are_independent_of_holdout_labels_and_row_order(spark, sample_dir):
    reviews, *contact_dfs = read_review_tables(spark, sample_dir)
    is_holdout = col("queued_at").cast("string") >= "2024-05-15"
    flipped_reviews = reviews.withColumn(
        "is_match", col("is_match") != is_holdout
    ).repartition(5)
    original_scores, flipped_scores = (
        to_sorted_tuples(matching.score_queue(df, *contact_dfs, "2024-05-15").scores)
        for df in (reviews, flipped_reviews)
    )
    assert original_scores == flipped_scores


@pytest.mark.parametrize(
    ("train_before", "n_train"), [("2024-05-15", 2), ("2000-01-01", 0)]
)
def test_every_pair_is_scored_even_without_records_or_labels(
    spark, odd_dir, train_before, n_train
):
    scores = to_sorted_tuples(customer_match_model(spark, odd_dir, train_before))
    assert [role for _, role, _, _ in scores] == ["train"] * n_train + ["test"] * (
        3 - n_train
    ) + ["unlabelled"]
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for _, _, probability, predicted in scores
    )
    assert [predicted for _, _, _, predicted in scores[:3]] == [True, False, True]


def test_known_agreement_rates_are_recovered_without_labels():
    rng = np.random.default_rng(6)
    match_probs = np.array([0.1, 0.2, 0.7])
    non_match_probs = np.array([0.85, 0.1, 0.05])
    levels = np.vstack(
        [
            rng.choice(3, (20_000, 4), p=match_probs),
            rng.choice(3, (60_000, 4), p=non_match_probs),
        ]
    )
    levels[rng.random(levels.shape) < 0.2] = MISSING
    prior, weights = estimate_weights(*np.unique(levels, axis=0, return_counts=True))
    assert prior == pytest.approx(np.log(1 / 3), abs=0.05)
    assert np.allclose(weights, np.log(match_probs / non_match_probs), atol=0.1)


def test_unsupervised_scores_agree_with_manual_review_labels(spark, sample_dir):
    scores = customer_match_weights(spark, sample_dir).toArrow()
    labelled = (
        scores.join(run_sql(EQUAL_EMAIL_VERDICTS, sample_dir), "review_id")
        .drop_null()
        .to_pandas()
    )
    accuracy = ((labelled["match_probability"] >= 0.5) == labelled["is_match"]).mean()
    assert accuracy > max((labelled["same_email"] == labelled["is_match"]).mean(), 0.9)


def test_missing_records_get_zero_match_weights(spark, odd_dir, empty_dir):
    *_, (review_id, *weights, probability) = to_sorted_tuples(
        customer_match_weights(spark, odd_dir)
    )
    assert (review_id, weights) == (4, [0.0] * 4)
    assert 0 < probability < 1
    assert customer_match_weights(spark, empty_dir).isEmpty()


def test_extract_rerun_requests_only_failed_pages(spark, tmp_path):
    windows = crm_api.build_time_windows(
        spark, datetime(1970, 1, 1), datetime(1970, 1, 1, 1, 30), timedelta(hours=1)
    )
    assert to_sorted_tuples(windows) == [(0, 3600), (3600, 5400)]

    def make_page_responses(
        window: tuple[int, int], page: int, n_pages: int, n_throttled: int
    ) -> list[tuple]:
        url = f"https://crm.example/customers?changed_from={window[0]}&changed_before={window[1]}&page={page}"
        body = json.dumps(
            {
                "n_pages": n_pages,
                "customers": [{"event_id": window[0] + page}, {"event_id": 0}],
            }
        )
        return [
            *((url, n, 429, None) for n in range(n_throttled)),
            (url, n_throttled, 200, body),
        ]

    def extract_event_ids(responses: list[tuple]) -> list:
        recordings = spark.createDataFrame(
            responses, "url string, response_id bigint, http_status int, body string"
        )
        transport = recorded_transport(recordings, ["url"])
        policy = RetryPolicy(retries=2, wait_seconds=0)
        changes = crm_api.extract_changes(
            windows, "https://crm.example", str(tmp_path), transport, policy
        )
        return to_sorted_tuples(changes.select("event_id"))

    with pytest.raises(ConnectionError, match="1 pages"):
        extract_event_ids(
            make_page_responses((0, 3600), 1, 2, 2)
            + make_page_responses((0, 3600), 2, 2, 3)
            + make_page_responses((3600, 5400), 1, 1, 0)
        )
    assert extract_event_ids(make_page_responses((0, 3600), 2, 2, 0)) == [
        (0,),
        (1,),
        (2,),
        (3601,),
    ]


def test_cursor_pagination_stops_at_last_page_gap_or_cycle(spark, tmp_path):
    def make_page(next_cursor: str | None, *items: object) -> str:
        page_items = [
            {"event_id": item, "crm_id": "A"} if isinstance(item, int) else item
            for item in items
        ]
        return json.dumps({"items": page_items, "next_cursor": next_cursor})

    detailed_event = {
        "event_id": 1,
        "crm_id": "A",
        "updated_at": "2024-07-01T09:30:00Z",
        "phone": 5,
        "is_deleted": True,
    }
    responses = [
        ("whole", 503, make_page(None, 99)),
        ("whole", 200, '{"items": null}'),
        (
            "whole",
            200,
            make_page("1", detailed_event, None, {"event_id": "7", "crm_id": "A"}),
        ),
        ("whole", 200, make_page(None, 98)),
        *(
            (f"whole&cursor={n}", 200, make_page(str(n + 1) * (n < 5), n, n + 1))
            for n in range(1, 6)
        ),
        ("whole&cursor=stray", 200, make_page("2", 97)),
        ("cut", 200, make_page("1", 10)),
        ("cut&cursor=1", 200, make_page(None, 96) + "}"),
        ("loop", 200, make_page("1")),
        ("loop&cursor=1", 200, make_page("1", 11)),
    ]
    rows = [
        dict(zip(("response_id", "url", "http_status", "body"), (n, *row)))
        for n, row in enumerate(responses)
    ]
    data_dir = write_tables(tmp_path, crm_api_responses=rows)
    assert set(to_sorted_tuples(queries.crm_pull_audit(spark, data_dir))) == {
        ("whole", "complete", 6, 13, 2, None),
        ("cut", "broken", 1, 1, 0, "cut&cursor=1"),
        ("loop", "looping", 2, 1, 0, None),
    }
    events = to_sorted_tuples(
        queries.crm_page_events(spark, data_dir).select(
            "event_id", "updated_at", "is_deleted", "phone"
        )
    )
    id_only_events = [(n, None, None, None) for n in (2, 3, 4, 5, 6, 10, 11)]
    assert events == [*id_only_events, (1, datetime(2024, 7, 1, 9, 30), True, None)]


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_page_events_match_crm_events_schema(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = queries.crm_page_events(spark, data_dir)
    assert events.dtypes == read_tables(spark, data_dir, "crm_events")[0].dtypes
    assert events.isEmpty() == (tables == "empty_dir")
