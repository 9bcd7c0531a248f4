import math
import sys
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from spokeflow.functions import bands, dates, geo, names, numbers
from spokeflow.functions.days import Days, month_of, month_span, week_span
from tests.support import EPOCH


def evaluate(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_quotients_round_half_away_from_zero(spark):
    pairs = [(n, d) for n in range(-220, 221) for d in (-200, -8, 3, 8, 40, 200)] + [
        (9 * 10**16 + 7, 36 * 10**13)
    ]
    expected = [
        math.copysign(int(abs(Fraction(n, d)) * 100 + Fraction(1, 2)), n * d) / 100
        for n, d in pairs
    ]
    assert (
        evaluate(spark, "n long, d long", pairs, numbers.rounded_quotient("n", "d"))
        == expected
    )


def test_quotient_is_null_for_zero_divisor_or_null_operand(spark):
    quotient = numbers.rounded_quotient("n", "d")
    assert (
        evaluate(spark, "n long, d long", [(1, 0), (1, None), (None, 1)], quotient)
        == [None] * 3
    )


def test_weeks_start_on_sunday(spark):
    days = [date(2000, 1, 1) + timedelta(days=n) for n in range(29 * 366)]
    assert evaluate(spark, "d date", days, *dates.calendar_columns("d", "week")) == [
        int(day.strftime("%U")) for day in days
    ]


def test_dates_and_hours_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    epoch_micros = [
        -dates.MICROS_PER_DAY - 1,
        -dates.MICROS_PER_DAY,
        -1,
        0,
        1,
        1_684_367_999_999_999,
    ]
    fields = F.struct(
        dates.date_of("timestamp_micros(t)"), dates.hour_of("timestamp_micros(t)")
    )
    timestamps = [EPOCH + timedelta(microseconds=micros) for micros in epoch_micros]
    assert evaluate(session, "t long", epoch_micros, fields) == [
        (ts.date(), ts.hour) for ts in timestamps
    ]


def test_trims_all_unicode_whitespace_and_nothing_else(spark):
    # Python treats four separator control characters as whitespace, but Unicode does not.
    whitespace = "".join(
        chr(n)
        for n in range(sys.maxunicode)
        if chr(n).isspace() and not 0x1C <= n <= 0x1F
    )
    expected = f"{chr(0x200B)}à \t b{chr(0x1F)}"
    assert evaluate(
        spark,
        "s string",
        [whitespace + expected + whitespace, whitespace, None],
        names.trim_whitespace("s"),
    ) == [expected, "", None]


def test_parses_full_and_local_area(spark):
    areas = F.struct(names.full_area("s"), names.local_area("s"))
    actual = evaluate(spark, "s string", ["a, b , c", "a,b", "a,", "a", None], areas)
    assert actual == [("b , c", "b"), ("b", "b"), ("", ""), (None, None), (None, None)]


def test_trip_and_mean_duration_bands_differ_at_five_minutes(spark):
    seconds = [299, 300, 900, 901, 1800, 2700, 3600, 3601]
    assert evaluate(spark, "s long", seconds, bands.trip_duration_band("s")) == [
        1,
        2,
        2,
        3,
        3,
        4,
        5,
        6,
    ]
    assert evaluate(spark, "s long", seconds, bands.mean_duration_band("s / 60")) == [
        1,
        1,
        2,
        3,
        3,
        4,
        5,
        6,
    ]


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (46.8, -27.4, -46.8, 152.6),
        (1.0, 1.0, 1.0, 1.0),
        (1.0, None, 1.0, 1.0),
    ]
    actual = evaluate(
        spark, "a double, b double, c double, d double", pairs, geo.distance_km(*"abcd")
    )
    assert actual == [
        pytest.approx(6371 * math.pi / 180),
        pytest.approx(6371 * math.pi),
        0,
        None,
    ]


def test_days_merge_into_ranges_and_expand_to_weeks_and_months():
    leap_day = (date(2024, 2, 29) - date(1970, 1, 1)).days
    assert Days([(5, 9), (1, 2), (3, 3), (6, 7), (20, 19)]).spans == [(1, 3), (5, 9)]
    assert (month_of(leap_day), month_of(-1), month_of(dates.LAST_DAY)) == (
        202402,
        196912,
        29424701,
    )
    assert (month_span(leap_day), week_span(leap_day)) == (
        (leap_day - 28, leap_day),
        (leap_day - 4, leap_day + 2),
    )
