"""Masking and tokenization of sensitive values."""

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, regexp_replace, sha2, struct, unhex, when

VISIBLE_DIGITS = 4

# The block size of SHA-256, and the inner and outer pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def mask_digits(text: Column) -> Column:
    """Mask all but the last four ASCII digits, or all digits if there are four or fewer. Preserve other characters."""
    next_digit_pattern = "(?:[^0-9]*+[0-9])"
    masked = regexp_replace(
        text, f"[0-9](?={next_digit_pattern}{{{VISIBLE_DIGITS}}})", "*"
    )
    exceeds_visible_digits = text.rlike(
        rf"\A{next_digit_pattern}{{{VISIBLE_DIGITS + 1}}}"
    )
    return when(exceeds_visible_digits, masked).otherwise(
        regexp_replace(text, "[0-9]", "*")
    )


def build_hmac_tokenizer(
    spark: SparkSession, secret: str
) -> Callable[[Column], Column]:
    """Return a function that maps strings to deterministic, hex-encoded HMAC-SHA256 tokens keyed by ``secret``.

    The key is passed to tasks as a DataFrame row because a literal would appear in query plans and
    leak into the event log.
    """
    if not secret:
        raise ValueError("the masking secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    pads = {
        name: [bytes(byte ^ pad for byte in key)]
        for name, pad in (("inner", _INNER_PAD), ("outer", _OUTER_PAD))
    }
    keys = (
        spark.createDataFrame(pa.table(pads)).select(struct("inner", "outer")).scalar()
    )

    def tokenize(text: Column) -> Column:
        inner_digest = unhex(sha2(concat(keys["inner"], text.cast("binary")), 256))
        return sha2(concat(keys["outer"], inner_digest), 256)

    return tokenize
