"""Normalization of names, addresses, emails and phone numbers for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    substring,
    translate,
    trim,
    unhex,
    when,
)

PHONE_DIGITS = 10


def _extract_words(text: Column) -> Column:
    normalized = translate(lower(text), "áéíóúüñ", "aeiouun")
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def fold(text: Column) -> Column:
    """Normalize text to lowercase, space-separated words without Spanish accents, or null if it has no words."""
    return empty_to_null(array_join(_extract_words(text), " "))


def name_key(name: Column) -> Column:
    """Normalize a name as ``fold`` does and sort its words, so that "Ruiz, Ana" matches "Ana Ruiz"."""
    return empty_to_null(array_join(sort_array(_extract_words(name)), " "))


def lower_trimmed(text: Column) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return lower(empty_to_null(trim(text)))


def email_key(email: Column) -> Column:
    """Trim and lowercase an email address. Return null unless it has exactly one ``@`` with text on both sides."""
    return when(trim(email).rlike(r"\A[^@]++@[^@]++\z"), lower_trimmed(email))


def digits(text: Column) -> Column:
    """Extract the ASCII digits from a string, returning null if there are none."""
    return empty_to_null(regexp_replace(text, "[^0-9]+", ""))


def phone_key(phone: Column) -> Column:
    """Return the last ten digits, dropping country and trunk codes, or null if there are fewer than ten."""
    return empty_to_null(
        regexp_extract(digits(phone), rf"[0-9]{{{PHONE_DIGITS}}}\z", 0)
    )


def source_key(source: Column, source_id: Column) -> Column:
    """Build a key that is unique across source systems, such as ``f2:17``. Return null if the ID is null."""
    return concat(source, lit(":"), source_id.cast("string"))


def row_digest(*columns: str) -> Column:
    """Hash the exact values of ``columns`` with SHA-256 truncated to 128 bits. Null is distinct from any string."""
    parts = (coalesce(F.hex(col(name).cast("string")), lit("null")) for name in columns)
    return unhex(substring(sha2(concat_ws(",", *parts), 256), 1, 32))


def parent_folder(path: Column) -> Column:
    """Return the part of a path before its last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)
