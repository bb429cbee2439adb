"""Running counts kept while messages are ingested.

Each micro-batch's rows are counted per key inside the batch and the partial
counts are written to ``<out>/batch_id=<n>``, replacing that folder if the
batch is replayed after a restart, so every batch counts exactly once.  A
monitor's current totals are the sum of its partial counts (``read_counts``).
Writes cost O(batch), not O(table); the only streaming state is the intervals of
offsets already seen.  Old batch folders can be compacted
into a snapshot (``compact``); readers then combine the newest snapshot with
the batches after it, so reads stay bounded as batches accumulate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendscore.functions import times
from trendscore.operators import ingest as ig
from trendscore.streaming.ingest import DEFAULT_TRIGGER, hot_word_stream, raw_terms
from trendscore.streaming.redelivery import drop_redelivered

BATCH = "batch_id"
SNAPSHOTS = "snapshots"
THROUGH = "through"


class Monitor:
    """Keyed counts over a stream: ``keys`` and named count expressions."""

    def __init__(self, rows: DataFrame, keys: list[str], counts: dict[str, Column]):
        self.rows = rows
        self.keys = keys
        self.counts = counts

    def start(self, out: str, checkpoint: str, available_now: bool = False,
              trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
        keys, counts = self.keys, self.counts

        def write(batch: DataFrame, batch_id: int) -> None:
            partial = batch.groupBy(*keys).agg(*[c.alias(n) for n, c in counts.items()])
            partial.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")

        w = self.rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
        return w.start()

    def _schema(self) -> str:
        key_fields = [f for f in self.rows.schema.fields if f.name in self.keys]
        return ", ".join(
            [f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
            + [f"`{n}` bigint" for n in self.counts]
        )

    @staticmethod
    def _ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(prefix + "="))

    def _totals(self, spark: SparkSession, out: str, through: int | None) -> DataFrame:
        snapshots = [i for i in self._ids(spark, f"{out}/{SNAPSHOTS}", THROUGH) if through is None or i <= through]
        base = snapshots[-1] if snapshots else -1
        parts = spark.read.schema(self._schema()).option("basePath", out).parquet(f"{out}/{BATCH}=*")
        parts = parts.where(F.col(BATCH) > base)
        if through is not None:
            parts = parts.where(F.col(BATCH) <= through)
        parts = parts.drop(BATCH)
        if snapshots:
            snap = spark.read.schema(self._schema()).parquet(f"{out}/{SNAPSHOTS}/{THROUGH}={base}")
            parts = parts.unionByName(snap)
        return parts.groupBy(*self.keys).agg(*[F.sum(n).cast("long").alias(n) for n in self.counts])

    def read_counts(self, spark: SparkSession, out: str) -> DataFrame:
        """Current totals: the newest snapshot plus the partial counts of later batches."""
        return self._totals(spark, out, None)

    def compact(self, spark: SparkSession, out: str) -> int | None:
        """Write the totals through the newest batch present as a snapshot; returns that batch id.

        Nothing is removed: later reads simply skip the batches a snapshot covers.
        """
        batches = self._ids(spark, out, BATCH)
        if not batches:
            return None
        last = batches[-1]
        totals = self._totals(spark, out, last)
        totals.write.mode("overwrite").parquet(f"{out}/{SNAPSHOTS}/{THROUGH}={last}")
        return last


def _count() -> Column:
    return F.count(F.lit(1))


def hot_word_counts(stream: DataFrame, dictionary: DataFrame) -> Monitor:
    """Word occurrences per day partition and word."""
    return Monitor(hot_word_stream(stream, dictionary), ["year", "month", "day", "word"], {"count": _count()})


def reject_counts(stream: DataFrame) -> Monitor:
    """Rejected search records per arrival day and reason."""
    c = ig.classify_searches(drop_redelivered(stream)).where(F.col("reason").isNotNull())
    rows = c.select(F.to_date("msg_time").alias("arrival_day"), "reason")
    return Monitor(rows, ["arrival_day", "reason"], {"rejected": _count()})


def arrivals_per_hour(stream: DataFrame) -> Monitor:
    """Records per clock hour of arrival, accepted and rejected."""
    c = ig.classify_searches(drop_redelivered(stream))
    rows = c.select(times.hour_start("msg_time").alias("window_start"), "reason")
    return Monitor(
        rows,
        ["window_start"],
        {
            "accepted": F.count(F.when(F.col("reason").isNull(), 1)),
            "rejected": F.count(F.when(F.col("reason").isNotNull(), 1)),
        },
    )


def raw_term_counts(stream: DataFrame) -> Monitor:
    """Records per identical raw payload (null is one group)."""
    return Monitor(raw_terms(stream), ["name"], {"count": _count()})
