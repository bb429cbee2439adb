"""Drain a stored message table through a streaming job and read the result back.

These runs treat the table's Parquet file as the landed messages of a topic
and run each job with ``availableNow`` into a fresh folder of the shared
work area, so the streaming code path is exercised end to end.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from trendscore.operators import ingest as ig
from trendscore.operators.ingest import ARTICLE_COLUMNS
from trendscore.session import new_work_dir
from trendscore.sources import tables as tb
from trendscore.sources.messages import MESSAGE_SCHEMA, file_message_stream
from trendscore.streaming import ingest as si
from trendscore.streaming import monitors as mo
from trendscore.streaming.compaction import StreamedTable
from trendscore.streaming.replay import replay_epoch_times

log = logging.getLogger(__name__)

HOT_WORD_SCHEMA = "time timestamp_ntz, word string, year string, month string, day string"
ARTICLE_TABLE_COLUMNS = [c for c in ARTICLE_COLUMNS if c != "msg_offset"] + ["year", "month", "day"]


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching a stored table whether it is one Parquet file or a folder of them.

    A file stream source watches folders; a glob lets it take a single file too.
    """
    return tb.table_path(tables_dir, name) + "*"


def searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored search messages as a stream."""
    return file_message_stream(spark, table_glob(tables_dir, tb.SEARCH_MESSAGES))


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored article messages as a stream."""
    return file_message_stream(spark, table_glob(tables_dir, tb.ARTICLE_MESSAGES))


def read_hot_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a hot-word table written by the ingestion stream."""
    return spark.read.schema(HOT_WORD_SCHEMA).parquet(path).select(*si.HOT_WORD_COLUMNS)


def read_articles(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an article table written by the ingestion stream."""
    schema = like.schema
    return spark.read.schema(schema).parquet(path).select(*ARTICLE_TABLE_COLUMNS)


def hot_word_table(spark: SparkSession, path: str) -> StreamedTable:
    """The word table under ``path``, for compaction and for reading what was compacted."""
    return StreamedTable(spark, path, HOT_WORD_SCHEMA, si.DAY_PARTITIONS)


def article_table(spark: SparkSession, path: str) -> StreamedTable:
    """The article table under ``path``, likewise."""
    messages = spark.createDataFrame([], MESSAGE_SCHEMA)
    columns = ig.article_partition_keys(ig.decode_articles(messages)).drop("msg_offset", "msg_time").schema
    schema = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)
    return StreamedTable(spark, path, schema, si.ARTICLE_PARTITIONS)


def ingest_raw_terms(spark, tables_dir):
    """Stream the search messages into a raw-terms table and read it back."""
    work = new_work_dir(spark, "raw-terms")
    si.ingest_raw_terms(searches(spark, tables_dir), f"{work}/terms", f"{work}/_checkpoint", available_now=True).wait()
    return spark.read.schema("name string").parquet(f"{work}/terms")


def search_reject_table(spark: SparkSession, path: str) -> StreamedTable:
    """The table of rejected searches under ``path``."""
    return StreamedTable(spark, path, "msg_offset bigint, value string, reason string", [])


def _ingested_hot_words(spark: SparkSession, tables_dir: str) -> str:
    """The folder with the words and rejects of all search messages, streamed anew."""
    work = new_work_dir(spark, "hot-words")
    dictionary = tb.read_table(spark, tables_dir, tb.SEARCH_DICTIONARY)
    job = si.ingest_hot_words(
        searches(spark, tables_dir), dictionary, f"{work}/words", f"{work}/rejects",
        f"{work}/_checkpoint", available_now=True,
    )
    job.wait()
    log.info("hot-word ingestion: %s", job.stage_counts())
    return work


def ingest_hot_words(spark, tables_dir):
    """Stream the search messages into day-partitioned words (and rejects); read the words back."""
    return read_hot_words(spark, f"{_ingested_hot_words(spark, tables_dir)}/words")


def replay_rejected_searches(spark, tables_dir):
    """Ingest all searches, then take in those rejected for an epoch time; the words this adds."""
    work = _ingested_hot_words(spark, tables_dir)
    words, rejects = hot_word_table(spark, f"{work}/words"), search_reject_table(spark, f"{work}/rejects")
    run = replay_epoch_times(words, rejects, tb.read_table(spark, tables_dir, tb.SEARCH_DICTIONARY))
    return words.added(run).select(*si.HOT_WORD_COLUMNS)


def ingest_articles(spark, tables_dir):
    """Stream the article messages into the partitioned article table (and rejects); read it back."""
    work = new_work_dir(spark, "articles")
    stream = articles(spark, tables_dir)
    si.ingest_articles(stream, f"{work}/articles", f"{work}/rejects", f"{work}/_checkpoint", available_now=True).wait()
    like = si.article_stream(stream)
    return read_articles(spark, f"{work}/articles", like)


def dedupe_redelivered_messages(spark, tables_dir):
    """Stream the search messages with redelivered copies removed; read them back."""
    work = new_work_dir(spark, "messages")
    si.dedupe_messages(searches(spark, tables_dir), f"{work}/messages", f"{work}/_checkpoint", available_now=True).wait()
    return spark.read.schema("msg_offset bigint, msg_partition int, msg_time timestamp_ntz, value string").parquet(
        f"{work}/messages"
    )


def _monitor(spark, monitor, label: str) -> DataFrame:
    work = new_work_dir(spark, label)
    q = monitor.start(f"{work}/counts", f"{work}/_checkpoint", available_now=True)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return monitor.read_counts(spark, f"{work}/counts")


def stream_hot_word_counts(spark, tables_dir):
    """Running word counts per day partition, kept while the searches stream in."""
    dictionary = tb.read_table(spark, tables_dir, tb.SEARCH_DICTIONARY)
    return _monitor(spark, mo.hot_word_counts(searches(spark, tables_dir), dictionary), "word-counts")


def stream_reject_counts(spark, tables_dir):
    """Running counts of rejected searches per arrival day and reason."""
    return _monitor(spark, mo.reject_counts(searches(spark, tables_dir)), "reject-counts")


def search_arrivals_per_hour(spark, tables_dir):
    """Searches arriving per clock hour, accepted and rejected."""
    return _monitor(spark, mo.arrivals_per_hour(searches(spark, tables_dir)), "arrivals")


def stream_raw_term_counts(spark, tables_dir):
    """Running counts of identical raw search payloads."""
    return _monitor(spark, mo.raw_term_counts(searches(spark, tables_dir)), "raw-term-counts")
