"""Leaderboards and word statistics over the stored hot-word table."""

from __future__ import annotations

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from trendscore.functions import times
from trendscore.functions.text import nfkc_lower
from trendscore.operators import ingest as ig
from trendscore.operators import terms as tm
from trendscore.operators.topk import top_k_per_group
from trendscore.session import new_work_dir
from trendscore.sinks.articles import first_crawls, newest_crawls
from trendscore.sinks.leaderboard import publish_files
from trendscore.sources import tables as tb

def _hot_words(spark: SparkSession, tables_dir: str):
    return tb.read_table(spark, tables_dir, tb.HOT_WORDS)


def _long_words(df):
    return df.where(F.length("word") >= tm.MIN_WORD_LENGTH)


def term_counts(spark, tables_dir):
    """Occurrences of every stored word, null included as its own group."""
    return tm.term_counts(_hot_words(spark, tables_dir))


def term_leaderboard(spark, tables_dir):
    """Every stored word (null included) ranked by count, ties by word."""
    return tm.rank_all_terms(tm.term_counts(_hot_words(spark, tables_dir)))


def hot_word_leaderboard(spark, tables_dir, k: int = tm.TOP_K):
    """The k most frequent stored words longer than one character."""
    return tm.top_terms(tm.term_counts(_long_words(_hot_words(spark, tables_dir))), k)


def daily_top_words(spark, tables_dir, k: int = tm.TOP_K):
    """Per stored day partition, its k most frequent words longer than one character."""
    return tm.top_terms_per_group(_long_words(_hot_words(spark, tables_dir)), ["year", "month", "day"], k)


def hot_words_in_range(spark, tables_dir, first: str = "2019-03-01", last: str = "2019-03-31", k: int = tm.TOP_K):
    """Top words over the day partitions first..last (partition text, inclusive)."""
    hw = _hot_words(spark, tables_dir)
    key = F.concat_ws("-", "year", "month", "day")
    return tm.top_terms(tm.term_counts(_long_words(hw.where(key.between(first, last)))), k)


def approx_distinct_words_per_day(spark, tables_dir):
    """Rows and distinct words per stored day partition.

    The distinct count is exact, as two aggregations: (day, word) pairs are
    de-duplicated map-side, then counted per day, with no per-group sets.  A
    HyperLogLog sketch undercounts small days (register collisions exceed the
    5 % bound there), and the exact plan costs one shuffle of distinct pairs.
    """
    hw = _hot_words(spark, tables_dir)
    keys = ["year", "month", "day"]
    per_day = hw.groupBy(*keys).agg(F.count(F.lit(1)).alias("words"))
    pairs = hw.where(F.col("word").isNotNull()).select(*keys, "word").distinct()
    distinct = pairs.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("distinct_words"))
    return per_day.join(distinct, keys, "left").select(
        *keys, "words", F.coalesce(F.col("distinct_words"), F.lit(0.0)).alias("distinct_words")
    )


def approx_top_words(spark, tables_dir, k: int = tm.TOP_K):
    """Top-k words longer than one character with their counts.

    Counts come from a map-side combined aggregation, so they are exact and
    trivially within any error bound; the report keeps the approximate
    query's double-typed count.
    """
    top = tm.top_terms(tm.term_counts(_long_words(_hot_words(spark, tables_dir))), k)
    return top.select("rank", "token", F.col("count").cast("double").alias("count"))


def publish_term_leaderboard(spark, tables_dir, target: str):
    """Rank every stored word and replace the leaderboard published at ``target``."""
    publish_files(term_leaderboard(spark, tables_dir), target)


def publish_hot_word_leaderboard(spark, tables_dir, target: str, k: int = tm.TOP_K):
    """Publish the top-k hot words, replacing the previous leaderboard at ``target``."""
    publish_files(hot_word_leaderboard(spark, tables_dir, k), target)


def _published(spark, board, label: str):
    target = f"{new_work_dir(spark, label)}/leaderboard"
    publish_files(board, target)
    return spark.read.schema(board.schema).parquet(target)


def term_leaderboard_job(spark, tables_dir):
    """Rank every stored word and replace the published leaderboard; returns what was published."""
    return _published(spark, term_leaderboard(spark, tables_dir), "term-leaderboard")


def hot_word_leaderboard_job(spark, tables_dir, k: int = tm.TOP_K):
    """Publish the top-k hot words over the previous leaderboard; returns what was published."""
    return _published(spark, hot_word_leaderboard(spark, tables_dir, k), "hot-word-leaderboard")


# Trailing days a word's count is compared with, and words reported per day.
RISING_LOOKBACK_DAYS = 7
RISING_TOP = 20


def rising_words(spark, tables_dir, lookback: int = RISING_LOOKBACK_DAYS, k: int = RISING_TOP):
    """Per day, the words whose count most exceeds their average of the previous days.

    lift = (count + 1) / (average daily count over the ``lookback`` previous
    days + 1), days without the word counting 0.  Days come from the stored
    partition keys read leniently (a legacy day 35 rolls into the next month).
    Counts are aggregated per (word, day) first, so the per-word window holds
    at most one row per day however frequent the word is.
    """
    hw = _long_words(_hot_words(spark, tables_dir))
    day = times.lenient_date(F.concat_ws("-", "year", "month", "day"))
    counts = hw.groupBy(day.alias("day"), "word").agg(F.count(F.lit(1)).alias("count"))
    prior = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback, -1)
    )
    scored = counts.select(
        "day",
        "word",
        "count",
        (F.coalesce(F.sum("count").over(prior), F.lit(0)) / F.lit(float(lookback))).alias("prior_avg"),
    ).withColumn("lift", (F.col("count") + 1) / (F.col("prior_avg") + 1))
    top = top_k_per_group(
        scored,
        ["day"],
        [F.desc("lift"), F.desc("count"), F.asc(F.col("word").cast("binary"))],
        k,
        salt=F.col("word"),
    )
    return top.select("day", F.col("rank").cast("int").alias("rank"), "word", "count", "prior_avg", "lift")


def article_mentions(articles):
    """Per publication day and folded token text: the articles with it, its total frequency, and
    the article in which it is most frequent (the earliest record of several)."""
    day = times.day_keys(F.col("pubdate"))
    tokens = articles.select("msg_offset", *day, F.explode("tokens").alias("t"))
    per_article = tokens.groupBy("year", "month", "day", nfkc_lower(F.col("t.text")).alias("text"), "msg_offset").agg(
        F.sum(F.coalesce("t.frequency", F.lit(0)).cast("long")).alias("n")
    )
    return per_article.groupBy("year", "month", "day", "text").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum("n").alias("mentions"),
        F.max_by("msg_offset", F.struct("n", -F.col("msg_offset"))).alias("top_article"),
    )


def hot_word_articles(spark, tables_dir, k: int = tm.TOP_K):
    """Each day's top words with the number of articles of that day that mention them.

    Case and character width do not matter; of an article crawled again only the newest
    record counts.  A word that no article mentions keeps its row, with zeros.
    """
    accepted = ig.decode_articles(tb.read_table(spark, tables_dir, tb.ARTICLE_MESSAGES))
    current = newest_crawls(first_crawls(accepted.select("id", "msg_offset", "msg_time", "pubdate", "tokens")))
    top = daily_top_words(spark, tables_dir, k).withColumn("text", nfkc_lower(F.col("token")))
    found = top.join(article_mentions(current), ["year", "month", "day", "text"], "left")
    none = F.lit(0).cast("long")
    return found.select(
        "year", "month", "day", "rank", "token",
        F.coalesce("articles", none).alias("articles"), F.coalesce("mentions", none).alias("mentions"), "top_article",
    )
