"""Tests comparing the exact arithmetic and date helpers with plain Python results."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hourmart.functions import dates, measures


def test_integer_sums_match_decimal_sums_over_full_range(spark):
    rng, max_cents = Random(1), 999_999_999
    cents = [(max_cents, max_cents)] * 50 + [(-max_cents, max_cents), (1, -1), (29, 57)]
    cents += [
        (rng.randint(-max_cents, max_cents), rng.randint(-max_cents, max_cents))
        for _ in range(500)
    ]
    rows = [(Decimal(hours) / 100, Decimal(rate) / 100) for hours, rate in cents]
    entries = spark.createDataFrame(
        rows, "hours decimal(9,2), hourly_rate_usd decimal(9,2)"
    )
    assert entries.agg(measures.sum_hours(), measures.sum_revenue("true")).first() == (
        sum(hours for hours, _ in rows),
        sum(hours * rate for hours, rate in rows),
    )


@pytest.mark.parametrize(
    ("is_billable", "expected"),
    [
        (True, (None, 0, None, None)),
        (False, (0, None, None, 0)),
        (None, (0, 0, None, 0)),
    ],
)
def test_sum_is_null_only_if_all_terms_are_null(spark, is_billable, expected):
    entries = spark.createDataFrame(
        [(None, Decimal(5), is_billable)],
        "hours decimal(9,2), hourly_rate_usd decimal(9,2), is_billable boolean",
    )
    assert entries.agg(*measures.fact_aggregates().values()).first() == expected


def test_division_rounds_once_with_ties_away_from_zero(spark):
    pairs = [
        ("0.01", "2"),
        ("-0.01", "2"),
        ("0.01", "-2"),
        ("-1", "-3"),
        ("49999999.99", "1e10"),
    ]
    pairs = [(Decimal(amount), Decimal(divisor)) for amount, divisor in pairs]
    df = spark.createDataFrame(
        [*pairs, (Decimal(1), Decimal(0))], "a decimal(38,6), d decimal(18,2)"
    )
    actual = df.select(measures.divide_to_cents(F.col("a"), F.col("d"))).collect()
    expected = [(a / d).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, d in pairs]
    assert [row[0] for row in actual] == [*expected, None]


def test_counts_weekdays_between_any_two_dates(spark):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(22)]
    date_ranges = spark.createDataFrame(
        [(a, b) for a in days for b in days], "a date, b date"
    )
    for start, end, actual in date_ranges.select(
        "*", dates.count_weekdays(F.col("a"), F.col("b"))
    ).collect():
        assert actual == sum(start <= day <= end and day.weekday() < 5 for day in days)


def test_subtract_months_preserves_time_and_clamps_to_month_end(spark):
    shifted = dates.subtract_months(
        dates.timestamp_ntz_literal(datetime(2024, 5, 31, 2, 30)), 3
    )
    assert spark.range(1).select(shifted).first()[0] == datetime(2024, 2, 29, 2, 30)


def test_month_range_crosses_years():
    assert dates.month_range(202311, 202402) == [202311, 202312, 202401, 202402]
    with pytest.raises(ValueError, match="after"):
        dates.month_range(202402, 202311)


@pytest.mark.parametrize("hours", ["0.125", "double(1)"])
def test_sum_hours_rejects_types_that_could_lose_precision(spark, hours):
    with pytest.raises(PySparkException, match="at most two decimals"):
        spark.range(8).selectExpr(f"{hours} AS hours").agg(measures.sum_hours()).first()
