"""Unit tests for type parsing, record hashing and rounding."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS
from tallyhouse.functions import parsing
from tallyhouse.functions.arithmetic import rounded_ratio, sum_units
from tallyhouse.functions.instants import (
    timestamp_literal,
    to_epoch_micros,
    monotonic_now_micros,
    to_utc_date,
)
from tallyhouse.functions.records import format_sql_template
from tallyhouse.models import staging
from tallyhouse.session import create_local_df
from tests import made_up
from tests.support import records, settings

UNPARSEABLE_CASES = dict.fromkeys([None, "", "   ", "n/a"])
CASES = {
    "text": {
        None: None,
        "": None,
        "  ": None,
        " a  b ": "a  b",
        "\ta\n": "\ta\n",
        " ": " ",
    },
    "code": {" wa ": "WA", "ré": "RÉ", "": None},
    "email": {" Åsa@Example.TEST": "åsa@example.test"},
    "amount": UNPARSEABLE_CASES
    | {
        " 19.9 ": Decimal("19.90"),
        "+.5": Decimal("0.50"),
        "7.": Decimal("7.00"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.00499999999999999999999999999999999999999999": Decimal("0.00"),
        "1.5E2": Decimal("150.00"),
        "125e-003": Decimal("0.13"),
        "0e50": Decimal("0.00"),
        "1e-99999999999": Decimal("0.00"),
        "0" * 60 + "1": Decimal("1.00"),
        "9999999999.994": Decimal("9999999999.99"),
    }
    | dict.fromkeys(["9999999999.995", "1e99999999999"])
    | dict.fromkeys(["$19.90", "1,204.00", "NaN", ".", "1e", "1\n", "\t1", "١٢", "1d"]),
    "quantity": UNPARSEABLE_CASES
    | {"1.5": 2, "-2.5": -3, "0.4": 0, "1e3": 1000}
    | {"9223372036854775807": 2**63 - 1, "-9223372036854775808.4": -(2**63)}
    | dict.fromkeys(["9223372036854775807.5", "1e19", "3 pcs"]),
    "flag": UNPARSEABLE_CASES
    | dict.fromkeys(["true", "T", " Yes ", "y", "ON", "1"], True)
    | dict.fromkeys(["FALSE", "f", "no", "N", "Off", "0"], False)
    | dict.fromkeys(["2", "1.0", "true\t"]),
    "date": UNPARSEABLE_CASES
    | {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date.min}
    | dict.fromkeys(
        ["2025-02-29", "2025-1-5", "2025", "2025-01-05T00:00:00", "0000-01-01"]
    ),
    "time": UNPARSEABLE_CASES
    | {
        "2025-12-08": datetime(2025, 12, 8),
        " 2025-12-08T10:00:00Z ": datetime(2025, 12, 8, 10),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-12-08T00:10:00+05:30": datetime(2025, 12, 7, 18, 40),
        "2025-12-31 23:00:00.5-00:45": datetime(2025, 12, 31, 23, 45, 0, 500000),
        "2025-12-08T10:00:00.12345699999Z": datetime(2025, 12, 8, 10, 0, 0, 123456),
        "1500-02-28T00:00:00Z": datetime(1500, 2, 28),
    }
    | dict.fromkeys(
        [
            "2025-12-08T24:00:00Z",
            "2025-12-08T23:59:60Z",
            "2025-02-30T00:00:00Z",
            "2025-12-08T10:00Z",
            "2025-12-08Z",
            "2025-12-08T10:00:00.Z",
            "2025-12-08T10:00:00+0100",
            "2025-12-08T10:00:00+01:75",
            "2025-12-08T10:00:00+25:00",
            "2025-12-08T10:00:00 UTC",
            "2025-12-08t10:00:00z",
            "9999-12-31T23:59:59-05:00",
            "0001-01-01T00:00:00+05:00",
        ]
    ),
    "delivery_date": {
        "a/a_2025-12-08_2025-12-09.csv.gz": date(2025, 12, 8),
        "a/a_12025-12-089.csv.gz": date(2025, 12, 8),
        "a/a_2025-02-30_2025-12-09.csv.gz": None,
        "a/a_0000-01-01_2025-12-09.csv.gz": None,
        "a/a_by_hand.csv.gz": None,
    },
}


def apply_parser(spark, parser, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string").repartition(
        1
    )
    return {
        row["text"]: row["value"]
        for row in records(df.select("text", parser("text").alias("value")))
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CASES)
def test_parser(spark, kind, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_parser(spark, getattr(parsing, kind), CASES[kind]) == CASES[kind]


def test_amount_parser_matches_python_decimal_on_random_input(spark):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("0011559..+-eE ", k=rng.randint(1, 7)))
        for _ in range(20_000)
    }

    def expected_amount(text):
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
        ):
            return None
        value = Decimal(text.strip(" "))
        return (
            value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(value) < Decimal("9999999999.995")
            else None
        )

    assert apply_parser(spark, parsing.amount, texts) == {
        text: expected_amount(text) for text in texts
    }


def test_customer_record_hash_distinguishes_similar_records(spark):
    names = [
        ("a||", "b"),
        ("a", "||b"),
        ("<null>", "b"),
        (None, "b"),
        ("", "b"),
        (" a|| ", "b"),
    ]
    rows = [
        {"customer_id": "C1", "first_name": first, "last_name": last}
        for first, last in names
    ]
    rows += [
        {"customer_id": "C1", "created_at": f"2025-01-01T00:00:00.00000{digit}Z"}
        for digit in (1, 2)
    ]
    raw_rows = made_up.delivery(CUSTOMERS, "x", made_up.at("2025-01-02"), rows)
    raw_df = spark.createDataFrame(made_up.raw_table(CUSTOMERS, raw_rows))
    hashes = [
        row["_record_hash"]
        for row in records(
            staging.with_record_hash(staging.typed(raw_df, CUSTOMERS), CUSTOMERS)
        )
    ]
    assert [hashes.index(value) for value in hashes] == [0, 1, 2, 3, 3, 0, 6, 7]


def test_sum_units_is_independent_of_row_order(spark):
    near_max_long = 9 * 10**18
    for values, expected in (
        ([near_max_long, near_max_long, -near_max_long], near_max_long),
        ([near_max_long, -near_max_long, near_max_long], near_max_long),
        ([near_max_long, near_max_long], None),
    ):
        df = create_local_df(
            spark, [(value,) for value in values], "units long"
        ).coalesce(1)
        assert df.agg(sum_units("units")).first()[0] == expected


def test_rounded_ratio_avoids_double_rounding(spark):
    pairs = [
        ("49999.99", 10_000_000),
        ("50000.00", 10_000_000),
        ("-0.03", 2),
        ("1.00", 3),
        ("-2.00", -3),
        ("1e25", 7),
    ]
    rows = [(Decimal(amount), count) for amount, count in pairs] + [
        (Decimal(5), 0),
        (None, 0),
        (Decimal(5), None),
    ]
    ratio = rounded_ratio(F.col("amount"), F.col("n"), 2)
    ratios_df = create_local_df(spark, rows, "amount decimal(38,2), n bigint").select(
        ratio.alias("r")
    )

    def expected_ratio(amount, count):
        cents = Fraction(Decimal(amount)) * 100 / count
        return Decimal(
            int(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1)
        ).scaleb(-2)

    assert [row["r"] for row in records(ratios_df)] == [
        expected_ratio(*pair) for pair in pairs
    ] + [0, None, None]


def test_format_sql_template_interpolates_values_and_propagates_nulls(spark):
    df = create_local_df(
        spark, [(Decimal("1.5"), 2), (None, 2)], "a decimal(12,2), b int"
    )
    texts = [
        text
        for (text,) in df.select(
            format_sql_template("{a} less {b} is {a - b}")
        ).collect()
    ]
    assert texts == ["1.50 less 2 is -0.50", None]


def test_timestamps_are_interpreted_as_utc(spark):
    for timestamp in (
        datetime(2025, 12, 8, 0, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ):
        assert (
            spark.range(1)
            .select(to_utc_date(timestamp_literal(to_epoch_micros(timestamp))))
            .first()[0]
            == timestamp.date()
        )
    assert (
        monotonic_now_micros(None, to_epoch_micros(date(3000, 1, 1)))
        == to_epoch_micros(date(3000, 1, 1)) + 1
    )
