"""Splitting queries into words when the dictionary has long words."""

from trendscore.operators import terms as tm

LONG = "中" * 300


def test_a_place_is_looked_up_once_however_long_words_are(spark):
    # Queries and dictionary made up for the test.
    queries = spark.createDataFrame([(1, LONG), (2, "ab中文字 ABC x"), (3, None), (4, "中")], "msg_offset long, query string")
    dictionary = spark.createDataFrame([(LONG,), ("中文",), ("中文字",), (" 文字 ",), ("ab",), ("中a",), ("中",), ("中文",)], "word string")
    words = tm.tokenize(queries, dictionary)
    assert sorted(tuple(r) for r in words.collect()) == [
        (1, 0, LONG), (2, 0, "ab"), (2, 2, "中文"), (2, 2, "中文字"), (2, 3, "文字"), (2, 6, "abc"), (2, 10, "x"),
    ]
    # One generator for the runs and one for the places in them, none for the lengths of words.
    assert words._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 2
