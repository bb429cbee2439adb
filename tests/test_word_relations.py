"""Articles that mention hot words, and words searched together, against plain loops."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from bruteforce import dictionary, fold, records, search_verdict, tokens

from trendscore.plans import ingest, words
from trendscore.sources.messages import MESSAGE_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hot_word_articles(spark, data_dir, scale):
    tables = str(data_dir / scale)
    by_word = defaultdict(Counter)
    for a in ingest.latest_articles(spark, tables).select("msg_offset", "pubdate", "tokens").collect():
        for t in a.tokens:
            if t.text is not None:
                by_word[f"{a.pubdate:%Y-%m-%d}", fold(t.text)][a.msg_offset] += t.frequency or 0
    want = {}
    for r in words.daily_top_words(spark, tables).collect():
        found = by_word.get((f"{r.year}-{r.month}-{r.day}", fold(r.token)), {})
        top = min(found, key=lambda a: (-found[a], a)) if found else None
        want[r.year, r.month, r.day, r.rank] = (r.token, len(found), sum(found.values()), top)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in words.hot_word_articles(spark, tables).collect()}
    assert got == want


def test_mentions_of_folded_tokens(spark):
    # Articles made up for the test: full-width and upper-case spellings, ties, missing frequencies.
    rows = [
        (7, "2019-01-02 10:00:00", [("ＡＢ", 2), ("ab", 1), (None, 5)]),
        (3, "2019-01-02 00:00:00", [("Ab", 3)]),
        (9, "2019-01-02 00:00:00", [("ab", None), (" ab", 8)]),
    ]
    articles = spark.createDataFrame(rows, "msg_offset long, pubdate string, tokens array<struct<text:string,frequency:int>>")
    got = words.article_mentions(articles.withColumn("pubdate", articles.pubdate.cast("timestamp_ntz")))
    assert [tuple(r) for r in got.where("text = 'ab'").collect()] == [("2019", "01", "02", "ab", 3, 6, 3)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_related_hot_words(spark, data_dir, scale):
    tables = str(data_dir / scale)
    known, longest = dictionary(tables)
    searched, together = Counter(), defaultdict(Counter)
    hot = {r.token: r["rank"] for r in ingest.search_word_leaderboard(spark, tables).collect()}
    for r in records(tables, "search_messages"):
        reason, query, _ = search_verdict(r["value"])
        if reason is None and isinstance(query, str):
            found = {t for _, t in tokens(query, known, longest) if len(t) > 1}
            searched.update(found)
            for word in found & hot.keys():
                together[word].update(w for w in found if w not in word and word not in w)
    want = []
    for word, others in together.items():
        share = {w: n / (searched[w] + searched[word] - n) for w, n in others.items()}
        best = sorted(share, key=lambda w: (-share[w], w))[:10]
        want += [(hot[word], word, i + 1, w, others[w], share[w]) for i, w in enumerate(best)]
    assert want and sorted(tuple(r) for r in ingest.related_hot_words(spark, tables).collect()) == sorted(want)


def test_words_of_long_queries_do_not_carry_the_text(spark, tmp_path, monkeypatch):
    # Searches made up for the test: one with many words, an empty one, one without a query, and a repeated offset.
    long = " ".join(f"word{i}" for i in range(60))
    queries = [long, long, "word1 word2", "word2 word1", "", None, "word1 other"]
    rows = [(min(i, 5), 0, dt.datetime(2019, 1, 1), json.dumps({"query": q, "time": "2019-01-01 00:00:00"})) for i, q in enumerate(queries)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/search_messages.parquet")
    spark.createDataFrame([("词语",)], "word string").write.parquet(f"{tmp_path}/search_dictionary.parquet")
    carried, tokenize = [], ingest.tm.tokenize

    def watched(*args, **kw):
        carried.append(tokenize(*args, **kw))
        return carried[-1]

    monkeypatch.setattr(ingest.tm, "tokenize", watched)
    got = {(r.token, r.related): (r.together, r.similarity) for r in ingest.related_hot_words(spark, str(tmp_path)).collect()}
    # Of the five searches with words, all have word1 and four have word2.
    assert got["word1", "word2"] == got["word2", "word1"] == (4, 4 / 5)
    assert got["other", "word1"] == (1, 1 / 5) and ("other", "word2") not in got
    assert carried and all("query" not in words.columns for words in carried)
