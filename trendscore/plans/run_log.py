"""The record of scoring runs, kept beside the scores they write.

Every run has a number, a kind and a range of days, and adds one small row per finished
chunk.  A run is resumed only by a call for the same kind and range, and only while no other
run has written to the store since; anything else starts a run of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDER = "_runs"
SCHEMA = "run long, kind string, range_start date, range_end date, done_through date, finished boolean"


class RunLog:
    def __init__(self, spark: SparkSession, store_path: str):
        self.spark = spark
        self.path = f"{store_path}/{FOLDER}"

    def read(self) -> DataFrame:
        """All rows: one when a run begins, one per finished chunk and one when it ends."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def _runs(self) -> DataFrame:
        return self.read().groupBy("run", "kind", "range_start", "range_end").agg(
            F.max("done_through").alias("done_through"), F.max("finished").alias("finished")
        )

    def _add(self, run: int, kind: str, start: dt.date, end: dt.date, done: dt.date | None, finished: bool) -> None:
        row = self.spark.createDataFrame([(run, kind, start, end, done, finished)], SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)

    def resume_or_begin(self, kind: str, start: dt.date, end: dt.date) -> tuple[int, dt.date]:
        """The run to work on and its first day that is not finished."""
        last = self._runs().orderBy(F.desc("run")).first()
        if last and not last.finished and (last.kind, last.range_start, last.range_end) == (kind, start, end):
            return last.run, last.done_through + dt.timedelta(days=1) if last.done_through else start
        run = last.run + 1 if last else 1
        self._add(run, kind, start, end, None, False)
        return run, start

    def chunk_done(self, run: int, kind: str, start: dt.date, end: dt.date, through: dt.date) -> None:
        self._add(run, kind, start, end, through, False)

    def finish(self, run: int, kind: str, start: dt.date, end: dt.date) -> None:
        self._add(run, kind, start, end, end, True)

    def unfinished(self, kind: str) -> list[int]:
        """Runs of a kind that began and did not end, the oldest first."""
        return [r.run for r in self._runs().where((F.col("kind") == kind) & ~F.col("finished")).orderBy("run").collect()]
