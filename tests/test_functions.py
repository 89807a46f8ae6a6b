"""Test column functions against Python's own parsers. All contacts, secrets and malformed strings are synthetic."""

import csv
import hmac
import io
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakewright.functions import cleaning, dates, delimited, masking, money, text
from tests.support import evaluate, to_sorted_tuples

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def assert_evaluates_to(spark, function, expected: dict):
    assert (
        dict(zip(expected, evaluate(spark, function, expected), strict=True))
        == expected
    )


def test_parse_timestamp_requires_exact_format_and_valid_date(spark):
    invalid_dates = [
        "2023-02-29",
        "20240301",
        " 2024-03-01",
        "2024-03-01 ",
        "2024-03-01T00:00:00",
        "2024-03",
        "",
        None,
    ]
    valid_dates = {
        "2024-3-1": datetime(2024, 3, 1),
        "2024-02-29": datetime(2024, 2, 29),
    }
    assert_evaluates_to(
        spark, dates.parse_timestamp, valid_dates | dict.fromkeys(invalid_dates)
    )


@few_examples
@given(
    st.lists(
        st.datetimes(datetime(1000, 1, 1)).map(lambda ts: ts.replace(microsecond=0)),
        min_size=5,
    )
)
def test_supported_date_formats_round_trip(spark, timestamps):
    patterns = (
        "%Y-%m-%d",
        "%Y%m%d",
        "%Y-%m-%dT%H:%M:%S",
        "%Y-%m-%d %H:%M:%S",
        "%d/%m/%Y",
    )
    formatted_dates = [
        (ts.strftime(pattern), pattern) for ts in timestamps for pattern in patterns
    ]
    assert_evaluates_to(
        spark,
        dates.normalize_date,
        {date: datetime.strptime(date, pattern) for date, pattern in formatted_dates},
    )


def test_first_matching_date_format_takes_precedence(spark):
    formats = ["MM/dd/yyyy", "dd/MM/yyyy"]
    expected = {"01/02/2024": datetime(2024, 1, 2), "13/02/2024": datetime(2024, 2, 13)}
    assert_evaluates_to(
        spark, lambda date: dates.normalize_date(date, formats), expected
    )
    assert_evaluates_to(
        spark,
        lambda date: dates.matching_format_index(date, formats),
        {"01/02/2024": 1, "13/02/2024": 2, "x": None},
    )


def test_epoch_seconds_are_converted_to_given_time_zone(spark):
    expected = {
        "1704067200": datetime(2023, 12, 31, 18),
        "1719792000": datetime(2024, 6, 30, 19),
        "1704067200000": None,
        str(2**63 - 1): None,
    }
    assert_evaluates_to(
        spark,
        lambda seconds: dates.from_epoch_seconds(
            seconds.cast("bigint"), "America/Chicago"
        ),
        expected,
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text(',"ñ a\\$1', max_size=6), min_size=2, max_size=6), min_size=20
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(rows)
    assert (
        evaluate(spark, delimited.split_fields, buffer.getvalue().splitlines())
        == rows * 2
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    assert evaluate(
        spark, delimited.split_fields, ['"' + 'a,""' * 100_000 + '",b']
    ) == [['a,"' * 100_000, "b"]]


def test_only_exact_missing_tokens_become_null(spark):
    preserved_values = {field: field for field in (" ", "na", " NA", "none", "0")}
    assert_evaluates_to(
        spark,
        delimited.field_value,
        dict.fromkeys(delimited.MISSING_TOKENS) | preserved_values,
    )


def test_only_plain_decimal_numbers_are_parsed(spark):
    invalid_numbers = dict.fromkeys(
        ["inf", "Infinity", "1d", "1f", "0x10", " 1", "1\n", "1,5", ".", "e5", "٣"]
    )
    assert_evaluates_to(
        spark,
        delimited.to_double,
        {".75": 0.75, "+4.": 4.0, "-1E-2": -0.01, "007": 7.0} | invalid_numbers,
    )
    assert_evaluates_to(
        spark,
        delimited.to_bigint,
        {"007": 7, "+1": 1, str(-(2**63)): -(2**63), str(2**63): None, "1.": None},
    )


def test_fill_numeric_fills_missing_values_and_preserves_infinity(spark):
    expected = {None: 0.0, "NaN": 0.0, "-Infinity": float("-inf"), "2.5": 2.5}
    assert_evaluates_to(
        spark, lambda number: cleaning.fill_numeric(number.cast("double")), expected
    )


def test_contact_fields_are_normalized(spark):
    assert_evaluates_to(
        spark,
        text.fold,
        {" Av.  NÚÑEZ #12-b ": "av nunez 12 b", "- -": None, "Zoë": "zoë", None: None},
    )
    assert_evaluates_to(
        spark,
        text.name_key,
        {"Ruíz Ruiz, Ana": "ana ruiz ruiz", "ana RUIZ": "ana ruiz", "": None},
    )
    assert_evaluates_to(
        spark,
        text.email_key,
        {" A@B.example ": "a@b.example", "a@b@c": None, " @b": None, "a@ ": None},
    )
    assert_evaluates_to(
        spark,
        text.phone_key,
        {"+52 (555) 000-1111": "5550001111", "555 000 111": None, "s/n": None},
    )


def test_mask_digits_keeps_last_four_only_when_more_than_four(spark):
    expected = {
        "0000-1111 2222x": "****-**** 2222x",
        "12345": "*2345",
        "12-34": "**-**",
        "none": "none",
        None: None,
    }
    assert_evaluates_to(spark, masking.mask_digits, expected)


@pytest.mark.parametrize("secret", ["made-up", "made-up and longer than a block " * 4])
def test_tokens_are_standard_hmacs(spark, secret):
    expected = {
        value: hmac.new(secret.encode(), value.encode(), "sha256").hexdigest()
        for value in ("", "añ@b")
    }
    assert_evaluates_to(
        spark, masking.build_hmac_tokenizer(spark, secret), expected | {None: None}
    )


def test_net_amounts_are_exact_or_null(spark):
    rows = [
        (3, 199, None),
        (1, 10**18 - 1, 0),
        (1, 10**18, 0),
        (2**62, 2**62, 0),
        (2, 2**62, 2**63 - 1),
        (None, 5, 1),
    ]
    sales = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "n int, units long, price long, off long",
    )
    net_amount = money.net_from_cents(col("units"), col("price"), col("off"))
    expected = [
        Decimal("5.97"),
        Decimal("9999999999999999.99"),
        None,
        None,
        Decimal("0.01"),
        None,
    ]
    assert dict(to_sorted_tuples(sales.select("n", net_amount))) == dict(
        enumerate(expected)
    )
