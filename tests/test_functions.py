from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from tradewind.functions.amounts import (
    divide_half_even,
    to_money,
    percent,
    format_rupees,
)
from tradewind.functions.text import (
    first_null_column,
    apply_mapping,
    decode_payload_text,
)
from tradewind.functions.times import (
    to_utc_ntz,
    format_time_of_day,
    from_epoch_seconds,
    parse_iso_time,
    to_epoch_seconds,
    window_start,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def value():
    return col("value")


def evaluate_expression(spark, expression, data_type, values):
    df = spark.createDataFrame([(item,) for item in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_format_rupees_rounds_half_even_and_avoids_negative_zero(spark):
    cases = {
        494147.87: "Rs.494,148",
        64001.5: "Rs.64,002",
        64002.5: "Rs.64,002",
        -0.4: "Rs.0",
        -1234.5: "Rs.-1,234",
    }
    assert evaluate_expression(
        spark, format_rupees(value()), "double", [*cases, None]
    ) == [*cases.values(), None]


def test_division_rounds_exact_quotient(spark):
    near_ties = [(5 * 10**11 + offset, 10**12) for offset in (-1, 0, 1)] + [
        (15 * 10**11 + offset, 10**12) for offset in (-1, 0, 1)
    ]
    cases = [
        (cents, count) for cents in range(-13, 14) for count in (1, 2, 4, 7)
    ] + near_ties
    df = spark.createDataFrame(
        [(Decimal(cents) / 100, n) for cents, n in cases],
        "total decimal(36,2), n bigint",
    )
    rounded = [
        row[0]
        for row in df.select(
            divide_half_even(col("total"), col("n"), places=2)
        ).collect()
    ]
    assert rounded == [round(Fraction(cents, count)) / 100 for cents, count in cases]


def test_division_handles_non_positive_divisors(spark):
    assert evaluate_expression(
        spark, divide_half_even(lit(5800), value(), places=1), "bigint", [446, 0, -3]
    ) == [13.0, 0.0, 0.0]
    assert evaluate_expression(spark, percent(lit(3), value()), "bigint", [2, 0]) == [
        150.0,
        None,
    ]


def test_money_sums_without_floating_point_error(spark):
    assert evaluate_expression(
        spark,
        F.sum(to_money("value")).cast("double"),
        "double",
        [0.1] * 30 + [1e13, -1e13],
    ) == [3.0]


def test_parse_iso_time_accepts_only_valid_timestamps_in_expected_format(spark):
    valid = {"2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59)}
    valid["2025-03-09T02:30:00.5Z"] = datetime(2025, 3, 9, 2, 30, 0, 500_000)
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T23:59:60Z",
        "2025-01-01 00:00:00Z",
        "soon",
        "",
    ]
    invalid += [
        "2025-01-01T00:00:00",
        "2025-01-01T00:00:00.1234567Z",
        "2025-01-01T00:00:00Z\n",
        "0000-01-01T00:00:00Z",
    ]
    parsed = evaluate_expression(
        spark, parse_iso_time(value(), "Z"), "string", [*valid, *invalid]
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_time_functions_are_independent_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 19, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]

    def evaluate(expression):
        return evaluate_expression(spark, expression, "timestamp_ntz", timestamps)

    assert evaluate(window_start("value")) == [
        datetime(2025, 3, 9, 2, 30, 10),
        datetime(1969, 12, 31, 23, 59, 50),
    ]
    assert evaluate(format_time_of_day(value())) == ["02:30:19", "23:59:59"]
    assert evaluate(to_epoch_seconds(value())) == [
        Decimal("1741487419.999999"),
        Decimal("-0.999999"),
    ]
    assert evaluate(from_epoch_seconds(to_epoch_seconds(value()))) == timestamps
    assert (
        evaluate(to_utc_ntz(timestamp_seconds(to_epoch_seconds(value())))) == timestamps
    )


def test_decode_payload_text_handles_empty_and_invalid_utf8_payloads(spark):
    payloads = [None, b"", b"a\xffb", "é".encode()]
    expected = ["empty", "empty", "a\N{REPLACEMENT CHARACTER}b", "é"]
    assert (
        evaluate_expression(spark, decode_payload_text(value()), "binary", payloads)
        == expected
    )


def test_mapping_matches_exactly_and_falls_back_to_default(spark):
    assert evaluate_expression(
        spark, apply_mapping(value(), {"a": 1, "b": 2}, 0), "string", ["b", "B", None]
    ) == [2, 0, 0]
    assert evaluate_expression(
        spark, first_null_column(["value"]), "string", ["", None]
    ) == [None, "value"]
