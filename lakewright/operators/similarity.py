"""Fuzzy matching of strings at edit distance 1, using blocking to avoid an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)


def find_single_edit_pairs(
    df: DataFrame, key: str, text_column: str, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Return row pairs, as ``left`` and ``right`` structs, whose strings have a Levenshtein distance of 1.

    Only rows with null-safe equal ``blocking_keys`` are paired, and strings must be distinct within a block.
    Strings one edit apart share a pattern with a wildcard of at most one character, so rows are self-joined
    on pattern hashes. The alphabet size bounds the strings per pattern, and every pair of them is a match.
    """
    position = col("_at")
    n_skipped = col("_skipped")
    prefix = substr(text_column, lit(1), position)
    suffix = substr(text_column, position + n_skipped + 1)
    patterns = (
        df.withColumn("_at", explode(sequence(lit(0), length(text_column))))
        .withColumn("_skipped", explode(lit([0, 1])))
        .select(key, xxhash64(*blocking_keys, prefix, suffix).alias("pattern"))
    )
    candidates = (
        patterns.toDF("left_key", "pattern")
        .join(patterns.toDF("right_key", "pattern").hint("merge"), "pattern")
        .filter(col("left_key") < col("right_key"))
    )
    pairs = candidates.select("left_key", "right_key").distinct()
    for side in ("left", "right"):
        pairs = pairs.join(
            df.select(col(key).alias(f"{side}_key"), struct("*").alias(side)),
            f"{side}_key",
        )

    # Verify each candidate pair to rule out hash collisions.
    for name in blocking_keys:
        pairs = pairs.filter(col("left")[name].eqNullSafe(col("right")[name]))
    return pairs.filter(
        levenshtein(col("left")[text_column], col("right")[text_column], 1) == 1
    ).select("left", "right")
