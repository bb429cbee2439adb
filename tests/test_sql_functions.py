"""The SQL event-time function agrees with the column expression."""

from trendscore.functions import times
from trendscore.functions.sql_functions import register_sql_functions

TEXTS = [
    "2018-03-14 15:55:49", "2018-03-99 44:55:49", "2018-13-01 00:00:00", "2019-02-29 00:00:00",
    "2018-5-8 1:2:3", "2018-05-08 16:21:14.123", "2018-05-08", "2018-05-08T16:21:14",
    "0000-01-01 00:00:00", "9999-12-31 23:59:60", "99999999999999999999-1-1 0:0:0", "", None,
]


def test_to_str_time_matches_lenient(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    df.createOrReplaceTempView("event_time_texts")
    got = {r.t: r.ts for r in spark.sql("SELECT t, to_str_time(t) AS ts FROM event_time_texts").collect()}
    want = {r.t: r.ts for r in df.select("t", times.lenient_timestamp("t").alias("ts")).collect()}
    assert got == want
    assert str(spark.sql("SELECT to_str_time('2018-03-99 44:55:49') AS ts").first().ts) == "2018-06-08 20:55:49"


def test_month_predicates_cover_the_window_once():
    import datetime as dt

    from trendscore.sources.settings import month_predicates

    preds = month_predicates("day", dt.datetime(2017, 6, 30), dt.datetime(2018, 6, 30))
    assert len(preds) == 13
    assert preds[0] == "day > '2017-06-30 00:00:00' AND day <= '2017-07-01 00:00:00'"
    assert preds[-1] == "day > '2018-06-01 00:00:00' AND day <= '2018-06-30 00:00:00'"
