"""Decoding search and article messages, including malformed and odd records.

All payloads here are made up for the tests.
"""

import datetime as dt

from trendscore.functions import json as js
from trendscore.functions import times
from trendscore.operators import ingest as ig
from trendscore.operators import terms as tm

MSG = "msg_offset bigint, msg_partition int, msg_time timestamp_ntz, value string"
T0 = dt.datetime(2018, 5, 8, 17, 0, 0)


def messages(spark, values):
    return spark.createDataFrame([(i, 0, T0, v) for i, v in enumerate(values)], MSG)


def test_search_verdicts(spark):
    values = [
        '{"query": "我们伟大的祖国永远强大", "time": "2018-05-08 16:21:14"}',
        '{"query": "Spark spark a", "time": "2018-03-99 44:55:49", "uid": "x"}',
        '{"query": "q", "time": 1550735877000}',
        '{"query": "q", "time": "1550735877000"}',
        '{"query": "q", "time": ""}',
        '{"query": "q"}',
        '{"query": "q", "time": null}',
        '{"query": "q", "tim',
        None,
        '["2018-05-08 16:21:14"]',
        '{"time": "2018-5-8 1:2:3"}',
        '{"query": "caf\\u00e9", "time": "2018-05-08T16:21:14"}',
    ]
    df = messages(spark, values)
    accepted = {r.msg_offset: (r.query, r.time) for r in ig.decode_searches(df).collect()}
    rejected = {r.msg_offset: r.reason for r in ig.reject_bad_searches(df).collect()}
    assert accepted == {
        0: ("我们伟大的祖国永远强大", dt.datetime(2018, 5, 8, 16, 21, 14)),
        1: ("Spark spark a", dt.datetime(2018, 6, 8, 20, 55, 49)),
        10: (None, dt.datetime(2018, 5, 8, 1, 2, 3)),
    }
    assert rejected == {
        2: "bad_time", 3: "bad_time", 4: "missing_time", 5: "missing_time", 6: "missing_time",
        7: "malformed", 8: "malformed", 9: "malformed", 11: "bad_time",
    }
    keys = {r.msg_offset: (r.year, r.month, r.day) for r in ig.derive_day_keys(ig.decode_searches(df)).collect()}
    assert keys[1] == ("2018", "06", "08")


def test_redelivered_copies_are_one_record(spark):
    v = '{"query": "a", "time": "2018-05-08 16:21:14"}'
    df = spark.createDataFrame([(7, 0, T0, v), (7, 0, T0, v), (8, 0, T0, v)], MSG)
    assert sorted(r.msg_offset for r in ig.decode_searches(df).collect()) == [7, 8]


def test_tokenize_with_dictionary(spark):
    # A made-up dictionary and queries.
    dictionary = spark.createDataFrame(
        [(w,) for w in ["我们", "伟大", "祖国", "永远", "强大", "不知", "不知道", "知道", "什么", " 知道 ", "Ｋ"]], "word string"
    )
    df = spark.createDataFrame(
        [(0, "我们伟大的祖国永远强大"), (1, "我不知道你在说什么"), (2, "Spark spark a"), (3, "ＡＢ１2-x😀y"), (4, None)],
        "msg_offset bigint, query string",
    )
    got = sorted((r.msg_offset, r.start, r.token) for r in tm.tokenize(df, dictionary).collect())
    assert got == [
        (0, 0, "我们"), (0, 2, "伟大"), (0, 5, "祖国"), (0, 7, "永远"), (0, 9, "强大"),
        (1, 1, "不知"), (1, 1, "不知道"), (1, 2, "知道"), (1, 7, "什么"),
        (2, 0, "spark"), (2, 6, "spark"), (2, 12, "a"),
        (3, 0, "ab12"), (3, 5, "x"), (3, 7, "y"),
    ]
    words = [r.token for r in tm.hot_words(tm.tokenize(df, dictionary)).where("msg_offset = 2").collect()]
    assert words == ["spark", "spark"]


ARTICLE = (
    '{{"id": "a1", "infoId": "i1", "author": "au", "title": "t", "content": "c", '
    '"contentLength": {length}, "language": "zh", "pubDate": {pub}, "pubDay": "2018-01-01 22:51:43", '
    '"updateTime": "2018-13-01 00:00:00", "uptime": "junk", "sourceDetail": "d", "sourceId": "S1", '
    '"sourceType": {source}, "sourceUrl": "u", "taskTokens": "tt", "tokens": {tokens}}}'
)
TOKEN = '{"cleandText": "x", "codeLevel1": 6, "codeLevel2": "7", "elementId": "E1", "frequency": 2, "infoId": "i1", "text": "x", "type": "ORG"}'


def article(length="12", pub='"2018-01-02 03:04:05"', source='"news"', tokens=None):
    return ARTICLE.format(length=length, pub=pub, source=source, tokens=tokens or f"[{TOKEN}]")


def test_article_verdicts(spark):
    values = [
        article(),
        article(pub="1550735877000"),
        article(pub='"1550735877000"'),
        article(pub='""'),
        article(pub='"2018-05-08"'),
        article(length='"12"'),
        article(length='"abc"'),
        article(length="null"),
        article(source="null"),
        article(source='""'),
        article(source='"news,forum"'),
        article(tokens=f"[{TOKEN}, null, {TOKEN}]"),
        article(tokens='"[' + TOKEN.replace('"', '\\"') + ']"'),
        article(tokens='"not json"'),
        "{truncated",
    ]
    df = messages(spark, values)
    acc = {r.msg_offset: r for r in ig.decode_articles(df).collect()}
    rej = {r.msg_offset: r.reason for r in ig.reject_bad_articles(df).collect()}
    assert rej == {3: "bad_pubdate", 4: "bad_pubdate", 6: "bad_length", 8: "bad_sourcetype",
                   9: "bad_sourcetype", 14: "malformed"}
    assert set(acc) | set(rej) == set(range(len(values)))
    a = acc[0]
    assert a.pubdate == dt.datetime(2018, 1, 2, 3, 4, 5)
    assert a.pubday == dt.date(2018, 1, 1)
    assert a.updatetime == dt.datetime(2019, 1, 1)
    assert a.uptime is None
    assert a.contentlength == 12
    assert a.tokens[0].codelevel1 == 6 and a.tokens[0].codelevel2 is None and a.tokens[0].type1 == "ORG"
    assert acc[1].pubdate == dt.datetime(2019, 2, 21, 7, 57, 57)
    assert acc[2].pubdate == dt.datetime(2019, 2, 21, 7, 57, 57)
    assert acc[5].contentlength == 12
    assert acc[7].contentlength is None
    assert acc[10].sourcetype == "news,forum"
    assert len(acc[11].tokens) == 1
    assert len(acc[12].tokens) == 1
    assert acc[13].tokens == []


def test_wide_column_scan(spark):
    from trendscore.sources.documents import wide_column_scan

    rows = spark.createDataFrame(
        [("a", {"cf:x": "1", "info:lang": "zh", "info:crawler": "n"}), ("b", {"ext:note": ""}), ("c", {"cf:x": "3"})],
        "row_key string, cells map<string,string>",
    )
    got = {r.row_key: r.cells for r in wide_column_scan(rows, "a", "c", ["cf", "info"], ["info:lang"]).collect()}
    assert got == {"a": {"cf:x": "1", "info:lang": "zh"}}
    everything = wide_column_scan(rows, "", "c", ["ext"], ["cf:x"]).collect()
    assert {r.row_key: r.cells for r in everything} == {"a": {"cf:x": "1"}, "b": {"ext:note": ""}, "c": {"cf:x": "3"}}


def test_shared_values_are_ready_before_rows_are_generated(spark):
    times_given = spark.createDataFrame([("2018-03-99 44:55:49",), (None,)], "t string")
    read = js.evaluate_once(times_given, times.lenient_timestamp("t"), "time").where("time is not null")
    plan = read._jdf.queryExecution().optimizedPlan().toString().splitlines()
    generator = next(line for line in plan if "Generate" in line)
    assert "regexp_extract" not in generator
    assert [str(row.time) for row in read.collect()] == ["2018-06-08 20:55:49"]
