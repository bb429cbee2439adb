"""Values that only look right: text after a value, trailing newlines, long epochs."""

from pyspark.sql import functions as F

from trendscore.functions import json as js
from trendscore.functions import times
from trendscore.operators import ingest as ig
from trendscore.operators.topk import number_rows


def test_payloads_hold_one_json_value(spark):
    texts = ['{"a": 1}', ' {"a": 1} \n', '{"a": 1} trailing', '{"a": 1}] x', '{"a": 1}, {"a": 2}', "[1]", "", None, "null"]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: r.ok for r in frame.select("i", js.is_object(js.parse("t")).alias("ok")).collect()}
    assert got == {i: i < 2 for i in range(len(texts))}


def test_times_end_where_the_text_ends(spark):
    texts = ["2018-05-08 01:02:03", "2018-05-08 01:02:03\n", "0001550735877000", "1550735877000\n", "000"]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    rows = frame.orderBy("i").select(times.strict_timestamp("t").isNotNull(), times.normalize_timestamp("t").cast("string")).collect()
    assert [r[0] for r in rows] == [True, False, False, False, False]
    assert [r[1] for r in rows[2:]] == ["2019-02-21 07:57:57", None, "1970-01-01 00:00:00"]


def test_many_long_values_are_numbered_once_each(spark):
    rows = spark.range(60_000).select(F.lit(1).alias("g"), F.sha2(F.col("id").cast("string"), 512).alias("word"))
    ranked = number_rows(rows, ["g"], [F.col("word")])
    counted = ranked.agg(F.count("rownum"), F.countDistinct("rownum"), F.min("rownum"), F.max("rownum")).first()
    assert tuple(counted) == (60_000, 60_000, 1, 60_000)


def test_last_value_of_a_repeated_key_counts(spark):
    # Messages made up for the test.
    rows = [(1, '{"time":"x","query":"a","time":"2019-01-02 03:04:05"}'), (2, '{"x":1,"x":2}')]
    got = ig.classify_searches(spark.createDataFrame(rows, "msg_offset long, value string")).collect()
    assert {r.msg_offset: (r.query, r.reason) for r in got} == {1: ("a", None), 2: (None, "missing_time")}
