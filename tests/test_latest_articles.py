"""The table of current articles against a plain loop over the accepted records."""

import random

from trendscore.operators import ingest as ig
from trendscore.plans import ingest
from trendscore.session import new_work_dir
from trendscore.sinks.articles import ArticleTable
from trendscore.sources import tables as tb


def expected(records):
    articles = {}
    for r in records:
        articles.setdefault(r["id"] or r["msg_offset"], []).append(r)
    want = {}
    for crawls in articles.values():
        newest = max(crawls, key=lambda r: (r["msg_time"], r["msg_offset"]))
        want[newest["msg_offset"]] = {**newest, "crawls": len(crawls), "first_seen": min(r["msg_time"] for r in crawls)}
    return want


def by_offset(df):
    return {r["msg_offset"]: r.asDict() for r in df.collect()}


def test_newest_crawl_wins_in_any_order(spark, data_dir):
    accepted = ig.decode_articles(tb.read_table(spark, str(data_dir / "odd"), tb.ARTICLE_MESSAGES))
    records = [r.asDict() for r in accepted.collect()]
    # Made-up further crawls: ids shared by several records, and records without an id.
    rng = random.Random(4)
    for r in records:
        r["id"] = rng.choice([None, "", "a", "A", "b ", r["id"]])
    want = expected(records)
    rng.shuffle(records)
    table = ArticleTable(spark, new_work_dir(spark, "test-articles"))
    half = len(records) // 2
    for batch, part in ((0, records[:half]), (1, records[half:]), (1, records[half:])):
        table.update(spark.createDataFrame(part, accepted.schema), batch)
    assert by_offset(table.read()) == want


def test_stored_articles(spark, data_dir):
    for name in ("sf0.01", "odd"):
        tables = str(data_dir / name)
        records = [r.asDict() for r in ig.decode_articles(tb.read_table(spark, tables, tb.ARTICLE_MESSAGES)).collect()]
        want = expected(records)
        for row in want.values():
            del row["msg_time"]
        assert by_offset(ingest.latest_articles(spark, tables)) == want
