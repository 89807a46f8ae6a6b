"""Train a classifier on manual review labels to predict whether a CRM record and an F2 customer are the same person."""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    col,
    count,
    count_if,
    exp,
    least,
    levenshtein,
    lit,
    size,
    split,
    struct,
    substring_index,
    try_divide,
)

from lakewright.functions.cleaning import first_matching_label, is_true
from lakewright.functions.dates import timestamp_ntz_literal
from lakewright.functions.text import source_key
from lakewright.operators.skew import lookup
from lakewright.plans.customers.contacts import (
    CONTACT_KEYS,
    conform_crm_records,
    conform_f2_records,
)
from lakewright.workspace import cached, materialize, observe_metrics

log = logging.getLogger(__name__)

MATCH_THRESHOLD = 0.5


class Evaluation(NamedTuple):
    """Test set metrics. A metric is ``None`` when its denominator is zero."""

    n_test: int
    accuracy: float | None
    precision: float | None
    recall: float | None


class ScoredQueue(NamedTuple):
    scores: DataFrame
    evaluation: Evaluation


def is_fuzzy_match(left: Column, right: Column) -> Column:
    """Return whether the Levenshtein distance between two strings is at most 2."""
    return levenshtein(left, right, 2) >= 0


def build_comparison_features() -> dict[str, Column]:
    """Build binary features comparing the contact keys in the ``crm`` and ``f2`` structs. Nulls evaluate to 0."""
    column_pairs = {
        key.removesuffix("_key"): (col(f"crm.{key}"), col(f"f2.{key}"))
        for key in CONTACT_KEYS
    }
    features = {}
    for name, (left, right) in column_pairs.items():
        features[f"{name}_compared"] = left.isNotNull() & right.isNotNull()
        features[f"{name}_equal"] = left == right
        features[f"{name}_close"] = is_fuzzy_match(left, right)

    crm_tokens, f2_tokens = (split(name, " ") for name in column_pairs["name"])
    n_shared = size(array_intersect(crm_tokens, f2_tokens))
    features |= {f"{n}_name_words": n_shared >= n for n in (1, 2, 3)}
    features["name_contained"] = features["name_compared"] & (
        n_shared == least(size(crm_tokens), size(f2_tokens))
    )
    crm_local_part, f2_local_part = (
        substring_index(email, "@", 1) for email in column_pairs["email"]
    )
    features["mailbox_equal"] = crm_local_part == f2_local_part
    return {name: is_true(feature).cast("double") for name, feature in features.items()}


def _with_contacts(
    pairs: DataFrame, join_key: Column, records: DataFrame, struct_name: str
) -> DataFrame:
    contacts = records.select("record_key", struct(*CONTACT_KEYS).alias(struct_name))
    return lookup(
        pairs.withColumn("record_key", join_key),
        contacts,
        ["record_key"],
        store_rows=True,
    ).drop("record_key")


def attach_pair_contacts(
    queue: DataFrame, events: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add both records' contact keys to each queued pair as structs ``crm`` and ``f2``, including deleted records."""
    pairs = _with_contacts(
        queue, source_key(lit("f1"), col("crm_id")), conform_crm_records(events), "crm"
    )
    return _with_contacts(
        pairs,
        source_key(lit("f2"), col("customer_id")),
        conform_f2_records(customers),
        "f2",
    )


def _fit_match_model(train_df: DataFrame, features: list[str]) -> Column:
    """Fit a logistic regression and return the match probability as an expression over the feature columns.

    Pairs with identical features and label are first aggregated into one weighted row. This leaves a few hundred
    rows regardless of queue size, and sorting them makes the fit deterministic across clusters.
    """
    patterns = (
        train_df.groupBy(*features, "is_match")
        .count()
        .repartition(1)
        .sortWithinPartitions(*features, "is_match")
    )
    weighted = patterns.select(
        array_to_vector(array(*features)).alias("features"),
        col("is_match").cast("double").alias("label"),
        "count",
    )
    with cached(weighted):
        model = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
        ).fit(weighted)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _evaluate(test_df: DataFrame) -> Evaluation:
    predicted = col("predicted_match")
    actual = col("is_match")
    n_true_positives = count_if(predicted & actual)
    metrics = test_df.agg(
        count("*"),
        avg((predicted == actual).cast("double")),
        try_divide(n_true_positives, count_if(predicted)),
        try_divide(n_true_positives, count_if(actual)),
    )
    return Evaluation(*metrics.first())


def score_queue(
    queue: DataFrame, events: DataFrame, customers: DataFrame, train_before: str
) -> ScoredQueue:
    """Train on labelled pairs queued before ``train_before``, evaluate on the other labelled pairs, and score all.

    The model uses only contact comparison features, never ids. If the training set lacks either class,
    scoring falls back to exact email matching.
    """
    splits = {
        "unlabelled": col("is_match").isNull(),
        "train": col("queued_at") < timestamp_ntz_literal(train_before),
    }
    features = build_comparison_features()
    is_train = col("role") == "train"
    features_df, class_counts = observe_metrics(
        attach_pair_contacts(queue, events, customers).select(
            "review_id",
            first_matching_label(splits).otherwise("test").alias("role"),
            "is_match",
            *(feature.alias(name) for name, feature in features.items()),
        ),
        n_matches=count_if(is_train & col("is_match")),
        n_others=count_if(is_train & ~col("is_match")),
    )
    features_df = materialize(features_df, "pairs")

    probability = (
        _fit_match_model(features_df.filter(is_train), list(features))
        if all(class_counts.get.values())
        else col("email_equal")
    )
    scored = features_df.withColumn("match_probability", probability).withColumn(
        "predicted_match", col("match_probability") >= MATCH_THRESHOLD
    )
    evaluation = _evaluate(scored.filter(col("role") == "test"))
    log.info("customer match model: %s", evaluation)
    return ScoredQueue(
        scored.select("review_id", "role", "match_probability", "predicted_match"),
        evaluation,
    )
