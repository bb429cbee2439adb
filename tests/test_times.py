"""Lenient, strict and mixed time parsing."""

import datetime as dt

import pytest

from trendscore.functions import times

CASES = [
    ("2018-03-14 15:55:49", dt.datetime(2018, 3, 14, 15, 55, 49), dt.datetime(2018, 3, 14, 15, 55, 49)),
    ("2018-03-99 44:55:49", dt.datetime(2018, 6, 8, 20, 55, 49), None),
    ("2018-13-01 00:00:00", dt.datetime(2019, 1, 1), None),
    ("2019-02-29 00:00:00", dt.datetime(2019, 3, 1), None),
    ("2018-5-8 1:2:3", dt.datetime(2018, 5, 8, 1, 2, 3), None),
    ("2018-05-08 16:21:14.123", dt.datetime(2018, 5, 8, 16, 21, 14), None),
    ("2018-05-08", None, None),
    ("2018-05-08T16:21:14", None, None),
    ("0000-01-01 00:00:00", None, None),
    ("9999-12-31 23:59:60", None, None),
    ("99999999999999999999-1-1 0:0:0", None, None),
    ("2018-999999999-1 0:0:0", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    out = df.select(
        "t",
        times.lenient_timestamp("t").alias("lenient"),
        times.strict_timestamp("t").alias("strict"),
        times.normalize_timestamp("t").alias("norm"),
        times.normalize_date("t").alias("day"),
    ).collect()
    return {r.t: r for r in out}


@pytest.mark.parametrize("text,lenient,strict", CASES)
def test_lenient_and_strict(parsed, text, lenient, strict):
    assert parsed[text].lenient == lenient
    assert parsed[text].strict == strict


def test_epochs_and_dates(spark):
    df = spark.createDataFrame(
        [("1550735877000",), ("20180508",), ("2018-03-99 44:55:49",), ("2018-05-08",), ("abc",), ("-5",)], "t string"
    )
    got = {r.t: (r.ts, r.d) for r in df.select(
        "t", times.normalize_timestamp("t").alias("ts"), times.normalize_date("t").alias("d")).collect()}
    assert got["1550735877000"] == (dt.datetime(2019, 2, 21, 7, 57, 57), dt.date(2019, 2, 21))
    assert got["20180508"] == (dt.datetime(1970, 1, 1, 5, 36, 20), dt.date(1970, 1, 1))
    assert got["2018-03-99 44:55:49"] == (dt.datetime(2018, 6, 8, 20, 55, 49), dt.date(2018, 6, 7))
    assert got["2018-05-08"] == (None, dt.date(2018, 5, 8))
    assert got["abc"] == (None, None)
    assert got["-5"] == (None, None)
