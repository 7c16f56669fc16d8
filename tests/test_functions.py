"""Scalar SQL expressions, checked against plain Python."""

import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse import Policy
from tallyhouse.functions import clock, money, text

few_examples = settings(max_examples=25, deadline=None, derandomize=True, database=None)


def evaluate_expr(spark, expression: str):
    return spark.sql(f"VALUES ({expression})").collect()[0][0]


@few_examples
@given(st.integers(-(2**63) + 1, 2**63 - 1), st.decimals(0, "99.99", places=2))
@example(199, Decimal(1))
@example(2**63 - 1, Decimal("99.99"))
def test_percent_of_is_exact_and_truncates(spark, amount, percent):
    expected = int(amount * Fraction(percent) / 100)
    assert evaluate_expr(spark, money.percent_of(f"{amount}L", percent)) == expected


@pytest.mark.parametrize(
    ("part", "whole", "rate"), [(1, 32, "3.13"), (2, 3, "66.67"), (4, 4, "100")]
)
def test_percentage_rounds_half_up(spark, part, whole, rate):
    assert evaluate_expr(spark, money.percentage(str(part), str(whole))) == Decimal(
        rate
    )


@few_examples
@given(st.text("0899 +-()x'\\９", max_size=20))
@example("+998 (00) 123-45-67")
@example("8 00 123 45 67")
@example("56-78")
def test_clean_phone_normalizes_and_is_idempotent(spark, raw_phone):
    # The phone numbers are synthetic.
    digits = re.sub("[^0-9]", "", raw_phone)
    expected = digits[:12] if digits[:3] == "998" else f"998{digits[-9:]}"
    normalized_expr = text.clean_phone(text.quoted(raw_phone))
    assert evaluate_expr(
        spark, f"array({normalized_expr}, {text.clean_phone(normalized_expr)})"
    ) == [expected, expected]


def test_clean_email_only_trims_spaces_and_lowercases_ascii(spark):
    assert (
        evaluate_expr(spark, text.clean_email("'  ÄB@Bank.example\t '"))
        == "Äb@bank.example\t"
    )


@few_examples
@given(st.datetimes(datetime(1800, 1, 1), datetime(9000, 1, 1)))
@example(datetime(2024, 3, 10, 2, 30))
def test_timestamp_functions_ignore_session_time_zone(spark, timestamp):
    literal = clock.timestamp_literal(timestamp)
    expressions = (
        clock.to_micros(literal),
        clock.hour_of(literal),
        clock.month_of(literal),
    )
    assert tuple(
        evaluate_expr(spark, f"array(struct({', '.join(expressions)}))")[0]
    ) == (
        (timestamp - datetime.min) // timedelta(microseconds=1),
        timestamp.replace(minute=0, second=0, microsecond=0),
        timestamp.date().replace(day=1),
    )


def test_calendar_days_between_counts_date_boundaries(spark):
    start = datetime(2024, 1, 1, 23, 59)
    end = datetime(2024, 1, 2, 0, 1)
    assert (
        evaluate_expr(
            spark,
            clock.calendar_days_between(
                clock.timestamp_literal(start), clock.timestamp_literal(end)
            ),
        )
        == 1
    )


def test_timestamp_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="no zone"):
        clock.timestamp_literal(datetime.now(timezone.utc))


@pytest.mark.parametrize(
    "term", ["velocity_count", "anomaly_history", "savings_percent"]
)
def test_policy_rejects_negative_values(term):
    with pytest.raises(ValueError):
        Policy(**{term: -1})
