"""Typing of delivered text: dates, numbers, local-midnight epochs, delay totals."""

import datetime

import pytest
from pyspark.sql import functions as F

from skyrank.functions.delays import airline_delay, filled, is_delayed, non_airline_delay
from skyrank.functions.parsing import local_midnight_epoch, parse_day, parse_measure

DATES = [
    ("2016-3-7", datetime.date(2016, 3, 7)),
    ("2017-1-5", datetime.date(2017, 1, 5)),
    ("2017", datetime.date(2017, 1, 1)),
    ("2017-02", datetime.date(2017, 2, 1)),
    (" 2017-01-01 ", datetime.date(2017, 1, 1)),
    ("2017-01-01T10:00", datetime.date(2017, 1, 1)),
    ("2017-01-01 junk", datetime.date(2017, 1, 1)),
    ("2016-02-30", None),
    ("2017-02-30", None),
    ("01/05/2017", None),
    ("03/04/2019", None),
    ("tomorrow", None),
    ("", None),
    (None, None),
    ("+2017-01-01", None),
    ("20170-01-01", None),
    ("2017-01-01x", None),
]


def test_parse_day(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(parse_day(F.col("t"))).collect()]
    assert got == [d for _, d in DATES]


NUMBERS = [
    ("12.00", 12.0),
    (" 3.5 ", 3.5),
    ("-14.00", -14.0),
    ("1e3", 1000.0),
    ("Infinity", float("inf")),
    ("x", None),
    ("", None),
    (None, None),
    ("1.5f", None),
    ("0x10", None),
    ("+.5", 0.5),
    ("7.", 7.0),
    ("1.2.3", None),
    ("--1", None),
    ("1-2", None),
    (".", None),
]


def test_parse_measure(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r[0] for r in df.select(parse_measure(F.col("t"))).collect()]
    assert got == [v for _, v in NUMBERS]
    nan = df.sparkSession.createDataFrame([("NaN",)], "t string").select(F.isnan(parse_measure(F.col("t")))).first()[0]
    assert nan


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_local_midnight_epoch_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2016-12-31",), ("2017-01-01",), ("2017-07-01",)], "t string")
        got = [r[0] for r in df.select(local_midnight_epoch(parse_day(F.col("t")), "America/Denver")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1483167600, 1483254000, 1498888800]


def test_a_day_without_midnight_starts_with_its_first_second(spark):
    df = spark.createDataFrame([("2017-10-14",), ("2017-10-15",), ("2017-10-16",)], "t string")
    got = [r[0] for r in df.select(local_midnight_epoch(parse_day(F.col("t")), "America/Sao_Paulo")).collect()]
    assert got == [1507950000, 1508036400, 1508119200]


CAUSES = [
    # carrier, weather, nas, security, late aircraft -> airline, non-airline, flag
    (("10", "1", "2", "3", "20"), (30.0, 6.0, 1.0)),
    ((None, None, None, None, None), (0.0, 0.0, 0.0)),
    ((None, "5", None, None, None), (0.0, 5.0, 1.0)),
    (("x", "NaN", None, None, None), (0.0, 0.0, 0.0)),
    (("-5", "0", "0", "0", "5"), (0.0, 0.0, 0.0)),
]


def test_delay_totals_and_flag(spark):
    df = spark.createDataFrame([c for c, _ in CAUSES], "c string, w string, n string, s string, l string")
    v = {k: filled(parse_measure(F.col(k))) for k in "cwnsl"}
    a = airline_delay(v["c"], v["l"])
    b = non_airline_delay(v["w"], v["n"], v["s"])
    got = [tuple(r) for r in df.select(a, b, is_delayed(a, b)).collect()]
    assert got == [e for _, e in CAUSES]


def test_flag_treats_nan_as_not_positive(spark):
    df = spark.createDataFrame([(float("nan"), 0.0), (None, 1.0)], "a float, b float")
    got = [r[0] for r in df.select(is_delayed(F.col("a"), F.col("b"))).collect()]
    assert got == [0.0, None]
