"""Batch runs of the message decoders over a tables folder.

The streaming jobs apply the same operators per micro-batch; these batch
versions answer "what would ingestion accept, reject and write" for a whole
message table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendscore.functions import times
from trendscore.operators import ingest as ig
from trendscore.operators import terms as tm
from trendscore.operators.topk import top_k_per_group
from trendscore.session import new_work_dir
from trendscore.sinks.articles import ArticleTable
from trendscore.sources import tables as tb


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.read_table(spark, tables_dir, tb.SEARCH_MESSAGES)


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.read_table(spark, tables_dir, tb.ARTICLE_MESSAGES)


def word_rows(searches: DataFrame, dictionary: DataFrame, dedupe: bool = True) -> DataFrame:
    """The rows hot-word ingestion appends: time, word, year, month, day (+ msg_time).

    Accepted searches are split into words, one-character words dropped, and
    the day keys come from the leniently parsed time, so late records land
    in their own day.
    """
    accepted = ig.decode_searches(searches, dedupe=dedupe)
    words = tm.hot_words(tm.tokenize(accepted, dictionary, keep=["msg_offset", "time", "msg_time"]))
    return words.select(
        "time", F.col("token").alias("word"), *times.day_keys(F.col("time")), "msg_time"
    )


HOT_WORD_COLUMNS = ["time", "word", "year", "month", "day"]


def decode_searches(spark, tables_dir):
    """Accepted search records: query text and leniently parsed time."""
    return ig.decode_searches(_searches(spark, tables_dir)).select("msg_offset", "query", "time")


def reject_bad_searches(spark, tables_dir):
    """Search records that cannot be decoded or dated, with the reason."""
    return ig.reject_bad_searches(_searches(spark, tables_dir))


def validate_event_times(spark, tables_dir):
    """Lenient and strict readings of every search time given as text."""
    return ig.validate_event_times(_searches(spark, tables_dir))


def derive_day_keys(spark, tables_dir):
    """Text year, month and day partition keys of every accepted search."""
    return ig.derive_day_keys(ig.decode_searches(_searches(spark, tables_dir)))


def tokenize_queries(spark, tables_dir):
    """Words of every accepted query with their code-point offsets."""
    accepted = ig.decode_searches(_searches(spark, tables_dir))
    dictionary = tb.read_table(spark, tables_dir, tb.SEARCH_DICTIONARY)
    return tm.tokenize(accepted, dictionary, keep=["msg_offset"])


def decode_articles(spark, tables_dir):
    """Accepted article records as typed, lower-case columns with nested tokens."""
    return ig.decode_articles(_articles(spark, tables_dir)).select(*ig.ARTICLE_COLUMNS)


def latest_articles(spark, tables_dir):
    """Store the newest crawl of every accepted article and read the table back."""
    table = ArticleTable(spark, f"{new_work_dir(spark, 'latest-articles')}/articles")
    table.update(ig.decode_articles(_articles(spark, tables_dir)), 0)
    return table.read().drop("msg_time")


def reject_bad_articles(spark, tables_dir):
    """Article records that cannot be decoded, dated or routed, with the reason."""
    return ig.reject_bad_articles(_articles(spark, tables_dir))


def decode_article_tokens(spark, tables_dir):
    """One row per decoded token annotation of every accepted article."""
    return ig.decode_article_tokens(ig.decode_articles(_articles(spark, tables_dir)))


def normalize_timestamps(spark, tables_dir):
    """The three article time fields of every JSON-object record as timestamps."""
    return ig.normalize_timestamps(_articles(spark, tables_dir))


def normalize_dates(spark, tables_dir):
    """The article publication-day field of every JSON-object record as a date."""
    return ig.normalize_dates(_articles(spark, tables_dir))


def hot_word_rows(spark, tables_dir):
    """Word rows that hot-word ingestion writes for the whole search table."""
    dictionary = tb.read_table(spark, tables_dir, tb.SEARCH_DICTIONARY)
    return word_rows(_searches(spark, tables_dir), dictionary)


def _words_per_query_day(spark, tables_dir) -> DataFrame:
    """Word rows weighted by record count, one group per (query, event day, arrival day).

    Repeated searches of one query on one day are split into words once; each
    word row carries ``records``, the number of searches it stands for.
    """
    accepted = ig.decode_searches(_searches(spark, tables_dir))
    groups = accepted.groupBy(
        "query", F.to_date("time").alias("event_day"), F.to_date("msg_time").alias("arrival_day")
    ).agg(F.count(F.lit(1)).alias("records"))
    dictionary = tb.read_table(spark, tables_dir, tb.SEARCH_DICTIONARY)
    words = tm.hot_words(tm.tokenize(groups, dictionary, keep=["event_day", "arrival_day", "records"]))
    return words.select("*", *times.day_keys(F.col("event_day")))


def distinct_partitions(spark, tables_dir):
    """Day partitions the accepted words touch, with their row counts."""
    return (
        _words_per_query_day(spark, tables_dir)
        .groupBy("year", "month", "day")
        .agg(F.sum("records").cast("long").alias("rows"))
    )


def late_record_report(spark, tables_dir):
    """Per day partition: word rows, rows that arrived on a later day, and the largest delay."""
    rows = _words_per_query_day(spark, tables_dir)
    delay = F.datediff("arrival_day", "event_day")
    late = delay > 0
    return rows.groupBy("year", "month", "day").agg(
        F.sum("records").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("records"))), F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def search_word_leaderboard(spark, tables_dir, k: int = tm.TOP_K):
    """The k most frequent words of all accepted search queries, from the message table.

    Records are first counted per distinct query (a popular query collapses
    map-side), each distinct query is split once, and its words count as many
    times as the query was searched.
    """
    accepted = ig.decode_searches(_searches(spark, tables_dir))
    per_query = accepted.groupBy("query").agg(F.count(F.lit(1)).alias("searches"))
    dictionary = tb.read_table(spark, tables_dir, tb.SEARCH_DICTIONARY)
    words = tm.hot_words(tm.tokenize(per_query, dictionary, keep=["searches"]))
    counts = words.groupBy("token").agg(F.sum("searches").cast("long").alias("count"))
    return tm.top_terms(counts, k)


def related_words(searches: DataFrame, hot: DataFrame, k: int = 10) -> DataFrame:
    """The k words most closely tied to each hot word (hot_rank, token) by being searched together.

    ``searches`` has the distinct ``words`` of a query and how many ``searches`` it stands for.
    Similarity is the share of searches with both words among those with either.  Words that
    contain the hot word, or are part of it, are not related.  ``hot`` is broadcast: a
    leaderboard has a fixed number of rows.
    """
    searched = searches.select("searches", F.explode("words").alias("related")).groupBy("related").agg(
        F.sum("searches").alias("n")
    )
    with_hot = searches.select("*", F.explode("words").alias("token")).join(F.broadcast(hot), "token")
    pairs = with_hot.select("hot_rank", "token", "searches", F.explode("words").alias("related"))
    apart = pairs.where(~F.col("related").contains(F.col("token")) & ~F.col("token").contains(F.col("related")))
    together = apart.groupBy("hot_rank", "token", "related").agg(F.sum("searches").alias("together"))
    hot_searched = hot.join(searched, F.col("token") == F.col("related")).select("hot_rank", F.col("n").alias("hot_n"))
    both = together.join(searched, "related").join(F.broadcast(hot_searched), "hot_rank")
    scored = both.withColumn("similarity", F.col("together") / (F.col("n") + F.col("hot_n") - F.col("together")))
    order = [F.desc("similarity"), F.asc(F.col("related").cast("binary"))]
    top = top_k_per_group(scored, ["hot_rank"], order, k, salt=F.col("related"))
    return top.select("hot_rank", "token", F.col("rank").cast("int").alias("rank"), "related", "together", "similarity")


def related_hot_words(spark, tables_dir, k: int = 10):
    """For each of the most searched words, the k words most often searched together with it."""
    per_query = ig.decode_searches(_searches(spark, tables_dir)).groupBy("query").agg(F.count(F.lit(1)).alias("searches"))
    dictionary = tb.read_table(spark, tables_dir, tb.SEARCH_DICTIONARY)
    # Each of a query's words carries its digest: with the text itself, long queries take the square of their length.
    digested = per_query.withColumn("digest", F.unhex(F.sha2("query", 256)))
    words = tm.hot_words(tm.tokenize(digested, dictionary, keep=["digest", "searches"]))
    searches = words.groupBy("digest", "searches").agg(F.collect_set("token").alias("words"))
    hot = search_word_leaderboard(spark, tables_dir).select(F.col("rank").alias("hot_rank"), "token")
    return related_words(searches, hot, k)


def article_counts_by_source_day(spark, tables_dir):
    """Accepted articles, distinct ids and content characters per source type and day."""
    art = ig.article_partition_keys(ig.decode_articles(_articles(spark, tables_dir)))
    return art.groupBy("sourcetype", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_distinct("id").alias("distinct_ids"),
        F.coalesce(F.sum(F.col("contentlength").cast("long")), F.lit(0)).cast("long").alias("content_chars"),
    )


def article_token_leaderboard(spark, tables_dir, k: int = tm.TOP_K):
    """Annotated tokens ranked by total frequency over accepted articles."""
    toks = ig.decode_article_tokens(ig.decode_articles(_articles(spark, tables_dir)))
    per_article = toks.groupBy("text", "type1", "msg_offset").agg(
        F.sum(F.coalesce(F.col("frequency"), F.lit(0)).cast("long")).alias("f")
    )
    grouped = per_article.groupBy("text", "type1").agg(
        F.sum("f").cast("long").alias("total"), F.count(F.lit(1)).alias("articles")
    )
    order = [
        F.desc("total"),
        F.desc("articles"),
        F.asc_nulls_last(F.col("text").cast("binary")),
        F.asc_nulls_last(F.col("type1").cast("binary")),
    ]
    top = grouped.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "text", "type1", "total", "articles"
    )


def stage_counts(spark, tables_dir):
    """Records, rows, accepted, rejected by reason and written rows per ingestion job."""
    searches = _searches(spark, tables_dir)
    classified = ig.classify_searches(ig.records(searches))
    s_verdict = classified.select(
        F.coalesce(F.concat(F.lit("rejected:"), F.col("reason")), F.lit("accepted")).alias("stage")
    )
    s_all = searches.select(F.lit("rows").alias("stage")).unionByName(
        ig.records(searches).select(F.lit("records").alias("stage"))
    ).unionByName(s_verdict)

    articles = _articles(spark, tables_dir)
    a_class = ig.classify_articles(ig.records(articles))
    a_verdict = a_class.select(
        F.coalesce(F.concat(F.lit("rejected:"), F.col("reason")), F.lit("accepted")).alias("stage")
    )
    tokens = (
        a_class.where(F.col("reason").isNull())
        .select(F.explode("tokens"))
        .select(F.lit("tokens").alias("stage"))
    )
    a_all = articles.select(F.lit("rows").alias("stage")).unionByName(
        ig.records(articles).select(F.lit("records").alias("stage"))
    ).unionByName(a_verdict).unionByName(tokens)
    counted = (
        s_all.select(F.lit("searches").alias("job"), "stage")
        .unionByName(a_all.select(F.lit("articles").alias("job"), "stage"))
        .groupBy("job", "stage")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    words = _words_per_query_day(spark, tables_dir).agg(F.sum("records").cast("long").alias("n")).select(
        F.lit("searches").alias("job"), F.lit("words").alias("stage"), F.coalesce("n", F.lit(0)).alias("n")
    )
    return counted.unionByName(words)
