"""Column helpers checked against plain-Python definitions on rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemart.functions import columns as C
from tidemart.functions.money import to_money


def _week_by_counting(d: dt.date) -> int:
    """Week number by walking the year: week 1 holds 1 January, each Sunday starts a new week."""
    week, day = 1, dt.date(d.year, 1, 1)
    while day < d:
        day += dt.timedelta(days=1)
        if day.isoweekday() == 7:
            week += 1
    return week


def test_week_of_year_matches_day_by_day_count(spark):
    days = spark.range(0, 365 * 6 + 2).select(F.date_add(F.lit("2015-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    rows = days.select("d", C.week_of_year("d").alias("w")).collect()
    assert all(r["w"] == _week_by_counting(r["d"]) for r in rows)
    named = {dt.date(2017, 1, 1): 1, dt.date(2016, 1, 3): 2, dt.date(2018, 12, 31): 53, dt.date(2000, 12, 31): 54}
    df = spark.createDataFrame([(d,) for d in named], "d date")
    assert {r["d"]: r["w"] for r in df.select("d", C.week_of_year("d").alias("w")).collect()} == named


def test_int_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(3, 2), (-3, 2), (-1, 2), (None, 0), (7, 7)], "s bigint, n bigint")
    got = [r[0] for r in df.select(C.int_mean("s", "n")).collect()]
    assert got == [1, -1, 0, None, 1]


def test_truncated_ratio_does_not_round(spark):
    df = spark.createDataFrame([(5, 3), (2, 3), (10, 0), (1, 1)], "a bigint, b bigint")
    got = [r[0] for r in df.select(C.truncated_ratio("a", "b")).collect()]
    assert got == [Decimal("1.666666666666"), Decimal("0.666666666666"), None, Decimal("1.000000000000")]
    assert df.select(C.truncated_ratio("a", "b").alias("r")).schema["r"].dataType.simpleString() == "decimal(24,12)"


def test_day_diff_counts_midnights(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2017, 1, 1, 23, 59), dt.datetime(2017, 1, 2, 0, 1)), (dt.datetime(2017, 1, 5), dt.datetime(2017, 1, 2)), (dt.datetime(2017, 1, 5), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(C.day_diff("a", "b")).collect()] == [1, -3, None]


def test_lenient_int_and_timestamp(spark):
    df = spark.createDataFrame(
        [(" 5",), ("x",), ("",), ("4.5",), ("-3",), ("99999999999",), (None,), ("+7 ",)], "t string"
    )
    assert [r[0] for r in df.select(C.lenient_int("t")).collect()] == [5, None, None, None, -3, None, None, 7]
    ts = spark.createDataFrame(
        [("2018-01-02 03:04:05",), ("2018-01-02",), ("02/01/2018",), ("n/a",), ("",), ("2018-02-30",), ("2018-01-02 03:04:05.25",)],
        "t string",
    )
    got = [r[0] for r in ts.select(C.lenient_timestamp("t")).collect()]
    assert got == [
        dt.datetime(2018, 1, 2, 3, 4, 5),
        dt.datetime(2018, 1, 2),
        None,
        None,
        None,
        None,
        dt.datetime(2018, 1, 2, 3, 4, 5, 250000),
    ]


def test_blank_handling_and_control_chars(spark):
    df = spark.createDataFrame([("",), ("   ",), (" a ",), (None,), ("x\u0000y\u0001z",)], "t string")
    assert [r[0] for r in df.select(C.blank_text_to_null("t")).collect()] == [None, None, " a ", None, "x\u0000y\u0001z"]
    assert [r[0] for r in df.select(C.strip_control_chars("t")).collect()] == ["", "   ", " a ", None, "xyz"]
    sentinel = spark.createDataFrame([(dt.datetime(1900, 1, 1),), (dt.datetime(2017, 3, 1),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in sentinel.select(C.blank_timestamp_to_null("t")).collect()] == [None, dt.datetime(2017, 3, 1), None]


def test_hours_between_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 10, 14, 12), dt.datetime(2017, 10, 15, 12))], "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(C.hours_between("a", "b")).collect()[0][0] == 24.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_to_money_fails_instead_of_overflowing(spark):
    df = spark.createDataFrame([(Decimal("99999999999999999.99"),)], "v decimal(19,2)")
    try:
        df.select(to_money("v")).collect()
    except Exception as exc:
        assert "does not fit" in str(exc)
    else:
        raise AssertionError("an amount over decimal(18,2) must fail the job")
