"""Unsupervised scoring of candidate matches, requiring no manual review labels.

Each contact field matches exactly, matches approximately or differs, with different probabilities for matches
and non-matches (Fellegi and Sunter, "A theory for record linkage", 1969). These probabilities are estimated by
expectation maximisation from the frequency of each agreement pattern. Spark compares and counts the
pairs; with four fields there are at most 256 patterns, regardless of the number of pairs.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, get, lit, when

from lakewright.plans.customers.contacts import CONTACT_KEYS
from lakewright.plans.customers.matching import is_fuzzy_match
from lakewright.workspace import materialize

# A field that is null on either side is no evidence for or against a match.
DIFFERENT, CLOSE, EQUAL, MISSING = range(4)

ITERATIONS = 100


def _agreement_level(key: str) -> Column:
    left = col(f"crm.{key}")
    right = col(f"f2.{key}")
    return (
        when(left.isNull() | right.isNull(), MISSING)
        .when(left == right, EQUAL)
        .when(is_fuzzy_match(left, right), CLOSE)
        .otherwise(DIFFERENT)
    )


def estimate_weights(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the prior log odds of a match and the log-odds weight of each field's agreement levels.

    ``patterns`` has one row of levels per entry in ``counts``. Laplace smoothing prevents zero probabilities.
    """
    one_hot_levels = patterns[:, :, None] == np.arange(MISSING)

    def estimate_level_probabilities(n_pairs: np.ndarray) -> np.ndarray:
        smoothed_counts = np.tensordot(n_pairs, one_hot_levels, axes=1) + 1
        return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)

    prior = 0.0
    weights = np.tile([-1.0, 0.5, 1.0], (patterns.shape[1], 1))
    for _ in range(ITERATIONS):
        n_matches = counts / (
            1 + np.exp(-prior - np.tensordot(one_hot_levels, weights))
        )
        prior = np.log((n_matches.sum() + 1) / ((counts - n_matches).sum() + 1))
        weights = np.log(
            estimate_level_probabilities(n_matches)
            / estimate_level_probabilities(counts - n_matches)
        )
    return float(prior), weights


def compute_match_weights(pairs: DataFrame) -> DataFrame:
    """Return per-field log-odds weights and the ``match_probability`` for each pair from ``attach_pair_contacts``."""
    levels = materialize(
        pairs.select(
            "review_id", *(_agreement_level(key).alias(key) for key in CONTACT_KEYS)
        ),
        "pairs",
    )
    pattern_counts = np.array(
        sorted(levels.groupBy(*CONTACT_KEYS).count().collect())
    ).reshape(-1, len(CONTACT_KEYS) + 1)
    prior, weights = estimate_weights(pattern_counts[:, :-1], pattern_counts[:, -1])
    weight_columns = {
        key.replace("_key", "_weight"): get(lit([*level_weights, 0.0]), col(key))
        for key, level_weights in zip(CONTACT_KEYS, weights.tolist(), strict=True)
    }
    probability = 1 / (1 + exp(-sum(weight_columns.values(), lit(prior))))
    return levels.withColumns(weight_columns | {"match_probability": probability}).drop(
        *CONTACT_KEYS
    )
