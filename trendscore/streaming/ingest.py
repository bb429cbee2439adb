"""Streaming ingestion of search and article messages.

Each job is a set of Structured Streaming queries over one message stream:

* copies of a record (same partition and offset) are dropped however late they
  come; the offsets seen are kept as merged intervals (``redelivery``);
* accepted rows go to a Parquet file sink partitioned by their event day, so
  a late record lands in its own day however old; rejects go to a separate
  sink with their reason;
* every query has its own checkpoint; the file sink's commit log makes a
  replayed batch a no-op, so a stop and restart neither loses nor repeats rows.

Micro-batches run every 60 seconds by default; ``available_now=True`` drains
what is there and stops, which is what tests and backfills use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendscore.operators import ingest as ig
from trendscore.operators import terms as tm
from trendscore.functions import times
from trendscore.streaming.redelivery import drop_redelivered

DEFAULT_TRIGGER = "60 seconds"
HOT_WORD_COLUMNS = ["time", "word", "year", "month", "day"]
DAY_PARTITIONS = ["year", "month", "day"]
ARTICLE_PARTITIONS = ["sourcetype", *DAY_PARTITIONS]


# Writer tasks per output partition and micro-batch: each partition gets at
# most this many files per batch instead of one file per task.
FILES_PER_PARTITION = 2


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Route rows so each output partition is written by few tasks (deterministic buckets)."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(FILES_PER_PARTITION))
    return df.repartition(*partition_by, bucket)


def _start(df: DataFrame, path: str, checkpoint: str, partition_by=None,
           available_now: bool = False, trigger: str = DEFAULT_TRIGGER, name: str | None = None) -> StreamingQuery:
    if partition_by:
        df = clustered(df, partition_by)
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    if name:
        w = w.queryName(name)
    return w.start(path)


def counted(df: DataFrame, name: str) -> DataFrame:
    """Report the rows each micro-batch writes as observed metric ``name`` (no extra scan)."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


@dataclass
class IngestQueries:
    queries: list[StreamingQuery]

    def stage_counts(self) -> dict:
        """Rows written per stage, summed over the micro-batches the queries still report."""
        out: dict = {}
        for q in self.queries:
            for progress in q.recentProgress:
                for name, row in (progress.get("observedMetrics") or {}).items():
                    n = row.get("rows") if isinstance(row, dict) else row["rows"]
                    out[name] = out.get(name, 0) + (n or 0)
        return out

    def wait(self) -> None:
        for q in self.queries:
            q.awaitTermination()
            if q.exception():
                raise q.exception()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def raw_terms(stream: DataFrame) -> DataFrame:
    """One row per record: the payload exactly as delivered."""
    return drop_redelivered(stream).select(F.col("value").alias("name"))


def ingest_raw_terms(stream: DataFrame, out: str, checkpoint: str, **kw) -> IngestQueries:
    return IngestQueries([_start(counted(raw_terms(stream), "raw_terms_written"), out, checkpoint, **kw)])


def hot_word_stream(stream: DataFrame, dictionary: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Word rows of accepted searches (stateless after the dedupe)."""
    accepted = ig.decode_searches(drop_redelivered(stream), dedupe=False)
    keep = ["msg_offset", "time", "msg_time"]
    words = tm.hot_words(tm.tokenize(accepted, dictionary, keep=keep))
    cols = ["time", F.col("token").alias("word"), *times.day_keys(F.col("time"))]
    if with_arrival:
        cols.append("msg_time")
    return words.select(*cols)


def search_reject_stream(stream: DataFrame) -> DataFrame:
    return ig.reject_bad_searches(drop_redelivered(stream), dedupe=False)


def ingest_hot_words(stream: DataFrame, dictionary: DataFrame, out: str, rejects: str,
                     checkpoint_dir: str, **kw) -> IngestQueries:
    """Words to day partitions (year, month, day) and rejects with a reason."""
    cp = checkpoint_dir.rstrip("/")
    return IngestQueries([
        _start(counted(hot_word_stream(stream, dictionary), "words_written"), out, f"{cp}/words",
               partition_by=DAY_PARTITIONS, **kw),
        _start(counted(search_reject_stream(stream), "searches_rejected"), rejects, f"{cp}/rejects", **kw),
    ])


def article_stream(stream: DataFrame) -> DataFrame:
    accepted = ig.decode_articles(drop_redelivered(stream), dedupe=False)
    return ig.article_partition_keys(accepted).drop("msg_offset", "msg_time")


def ingest_articles(stream: DataFrame, out: str, rejects: str, checkpoint_dir: str, **kw) -> IngestQueries:
    """Articles to (sourcetype, year, month, day) partitions and rejects with a reason."""
    cp = checkpoint_dir.rstrip("/")
    rej = ig.reject_bad_articles(drop_redelivered(stream), dedupe=False)
    return IngestQueries([
        _start(counted(article_stream(stream), "articles_written"), out, f"{cp}/articles",
               partition_by=ARTICLE_PARTITIONS, **kw),
        _start(counted(rej, "articles_rejected"), rejects, f"{cp}/rejects", **kw),
    ])


def dedupe_messages(stream: DataFrame, out: str, checkpoint: str, **kw) -> IngestQueries:
    """Messages with redelivered copies removed, columns unchanged."""
    return IngestQueries([_start(drop_redelivered(stream), out, checkpoint, **kw)])
