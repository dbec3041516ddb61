import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql.functions import col, lit

from mandilake.functions import money, parsing, text
from mandilake.functions.distributions import chi_square_tail
from mandilake.operators.reshape import create_literal_df


def applied(spark, column_fn, values):
    df = create_literal_df(spark, [{"value": value} for value in values])
    return dict(df.select("value", column_fn(col("value"))).collect())


def evaluate_with_literals(spark, column_fn, *args):
    return spark.range(1).select(column_fn(*map(lit, args))).first()[0]


def test_parse_decimal_rounds_half_away_from_zero_and_handles_extreme_exponents(spark):
    valid_cases = {
        " 1.005 ": "1.01",
        "-1.005": "-1.01",
        ".5": "0.50",
        "5.": "5.00",
        "12E-1": "1.20",
    }
    valid_cases |= {
        "1e-999999999999": "0",
        "0e999999999999": "0",
        "0" * 60 + "7": "7",
        "99999999.994": "99999999.99",
    }
    invalid_inputs = [
        "",
        ".",
        "e5",
        "1e",
        "1 0",
        "1d",
        "0x10",
        "Infinity",
        "1\n",
        "１",
        "99999999.995",
        "1e999999999999",
    ]
    expected = {
        value: Decimal(number) for value, number in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert (
        applied(spark, lambda value: parsing.parse(value, "decimal(10,2)"), expected)
        == expected
    )


def test_parse_decimal_matches_python_on_random_input(spark):
    def parse_with_python(value):
        try:
            number = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return number if abs(number) < 100 else None

    rng = random.Random(0)
    tokens = [*"0123456789" * 2, *"..+-eE ", "995", "0" * 45, "9" * 45]
    values = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(20_000)}
    # Python rejects exponents of more than 18 digits; the test above covers extreme ones.
    expected = {
        value: parse_with_python(value)
        for value in values
        if not re.search(r"[eE][+-]?[0-9]{18}", value)
    }
    assert (
        applied(spark, lambda value: parsing.parse(value, "decimal(4,2)"), expected)
        == expected
    )


def test_parse_integer_returns_null_for_malformed_or_out_of_range_input(spark):
    expected = {"+7": 7, " -0 ": 0, "32767": 32767} | dict.fromkeys(
        ["32768", "7.0", "7\t", "1e1", "+"]
    )
    assert (
        applied(spark, lambda value: parsing.parse(value, "smallint"), expected)
        == expected
    )


def test_parse_date_returns_null_for_invalid_or_incomplete_dates(spark):
    expected = {"2024-02-29 ": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        [
            "2025-02-29",
            "2025-1-01",
            "2025-01",
            "2025-01-01T00",
            "0000-01-01",
            "not-a-date",
        ]
    )
    assert applied(spark, parsing.parse_date, expected) == expected


def test_normalise_status_uppercases_and_keeps_unknown_values(spark):
    expected = {
        "In Transit": "IN TRANSIT",
        " delivered ": "DELIVERED",
        "lost": "LOST",
        " ": None,
    }
    assert applied(spark, parsing.normalise_status, expected) == expected


def test_discount_band_lower_bound_is_inclusive(spark):
    expected = {
        5: "0-10",
        10: "10-30",
        29: "10-30",
        30: "30-50",
        45: "30-50",
        50: "50-70",
        70: "50-70",
        None: None,
    }
    assert applied(spark, money.discount_band, expected) == expected


def test_line_price_and_margin(spark):
    assert (
        evaluate_with_literals(spark, money.line_price, Decimal(1000), 1, Decimal(10))
        == 900
    )
    assert evaluate_with_literals(
        spark, money.line_price, Decimal("0.05"), 1, Decimal(10)
    ) == Decimal("0.05")
    assert (
        evaluate_with_literals(
            spark, money.estimated_margin, Decimal(900), Decimal(1000), 1
        )
        == 250
    )
    assert evaluate_with_literals(
        spark, money.estimated_margin, Decimal(0), Decimal("0.10"), 1
    ) == Decimal("-0.07")


def test_word_splitting_matches_python_str_split(spark):
    unicode_text = "x".join(map(chr, range(0x3100)))
    assert (
        evaluate_with_literals(spark, text.words, unicode_text) == unicode_text.split()
    )


def test_formats_currency_and_percentages(spark):
    assert (
        evaluate_with_literals(spark, text.rupees, Decimal("1234567.5"))
        == "₹1,234,567.50"
    )
    assert evaluate_with_literals(spark, text.percent, 0.116) == "11.6%"


@pytest.mark.parametrize(
    ("dof", "critical_value"),
    [(1, 3.841459), (2, 5.991465), (5, 11.070498), (1000, 1074.679449)],
)
def test_chi_square_tail_matches_published_five_percent_critical_values(
    dof, critical_value
):
    assert math.isclose(chi_square_tail(critical_value, dof), 0.05, rel_tol=1e-5)
