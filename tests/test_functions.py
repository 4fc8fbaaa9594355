"""Test column expressions against hand-computed values."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.functions import dates, money, rows, status, text
from orderloom.session import create_small_dataframe
from tests.support import settings


def evaluate(spark, expression, ddl, *inputs):
    return [
        row[0]
        for row in create_small_dataframe(spark, inputs, ddl)
        .select(expression)
        .collect()
    ]


def test_timestamp_literal_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        timestamp_col = dates.stamp(dst_gap_time)
        row = (
            spark.range(1)
            .select(timestamp_col, dates.period(dates.day(date(2024, 3, 1))))
            .first()
        )
    assert tuple(row) == (dst_gap_time, "2024-03")


def test_rejects_time_zone_aware_timestamp():
    with pytest.raises(ValueError, match="no time zone"):
        dates.stamp(datetime(2024, 1, 1, tzinfo=timezone.utc))


def test_periods_between_spans_year_boundary():
    assert dates.periods_between("2023-11", "2024-01") == [
        "2023-11",
        "2023-12",
        "2024-01",
    ]
    with pytest.raises(ValueError, match="no period"):
        dates.periods_between("2024-02", "2024-01")


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    birth_date = date(2004, 2, 29)
    as_of_dates = [date(2023, 2, 28), date(2023, 3, 1), date(2024, 2, 29), None]
    age_col = dates.completed_years("born", "day")
    ages = evaluate(
        spark,
        age_col,
        "born date, day date",
        *((birth_date, as_of) for as_of in as_of_dates),
    )
    assert ages == [18, 19, 20, None]


def test_platform_fee_rounds_half_away_from_zero(spark):
    amounts = [(Decimal(amount),) for amount in ("1.25", "-1.25", "1.24")]
    fees = evaluate(spark, money.platform_fee("paid"), "paid decimal(22,2)", *amounts)
    assert fees == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.12")]


def test_mean_price_just_under_half_a_cent_rounds_down(spark):
    price_col = (
        F.when(F.col("id") < 10_000, Decimal("0.01")).otherwise(0).cast(money.PRICE)
    )
    orders_df = spark.range(20_001).select(price_col.alias("product_price"))
    assert orders_df.agg(money.mean_price()).first()[0] == Decimal("0.00")


def test_unknown_statuses_rank_above_lifecycle_statuses(spark):
    statuses = [(name,) for name in (None, *status.LIFECYCLE, "Done", "")]
    ranks = evaluate(spark, status.status_rank(), "order_status string", *statuses)
    assert ranks == [None, 1, 2, 3, 4, 5, 5]


def test_fingerprint_distinguishes_similar_rows(spark):
    similar_rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ('a","b":"', None),
        (None, None),
    ]
    digests = evaluate(
        spark, F.hex(rows.fingerprint("ab")), "a string, b string", *similar_rows * 2
    )
    assert len(set(digests)) == len(similar_rows)


def test_normalise_words_unifies_scripts_accents_and_spacing(spark):
    names = [("Жанна  Ли",), (" ZHANNA-LI ",), ("Zhánna Li",), ("Zhánna Li",), ("🎁",)]
    normalised = evaluate(spark, text.normalise_words("name"), "name string", *names)
    assert normalised == ["zhanna li"] * 4 + [None]
