"""The daily score store: a Parquet table partitioned by score day.

Rows are ``alert_event_id, day, raw_score, score``; the partition column
``score_day`` is the day's date.  Writes use dynamic partition overwrite, so a
day is always replaced as a whole (never duplicated) and days a write does not
touch keep their files.  A replaced range gets one row without an alert per day,
which readers skip, so that days without new rows lose their old ones too.  An
update reads only the days it names, checkpoints the result to the shared folder
to cut it loose from the files it replaces, and rewrites the days that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscore.functions import times
from trendscore.session import shared_dir

SCORE_COLUMNS = ["alert_event_id", "day", "raw_score", "score"]
SCORE_SCHEMA = "alert_event_id string, day timestamp_ntz, raw_score double, score int, score_day date"
PARTITION = "score_day"


class ScoreStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _days(self) -> list[str]:
        """The stored days as folder names."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        names = (f.getPath().getName() for f in files.listStatus(folder))
        return sorted(n for n in names if n.startswith(f"{PARTITION}="))

    def _stored(self, start=None, end=None) -> DataFrame:
        low = f"{PARTITION}={times.as_date(start)}" if start is not None else ""
        high = f"{PARTITION}={times.as_date(end)}" if end is not None else "~"
        days = self._days()
        own = [day for day in days if low <= day <= high]
        if not own:
            return self.spark.createDataFrame([], SCORE_SCHEMA)
        # Folders of other days are not even listed.
        paths = [self.path] if len(own) == len(days) else [f"{self.path}/{day}" for day in own]
        rows = self.spark.read.schema(SCORE_SCHEMA).option("basePath", self.path).parquet(*paths)
        return rows.where(F.col("alert_event_id").isNotNull() | F.col("raw_score").isNotNull())

    def read(self, start=None, end=None) -> DataFrame:
        """The stored rows, of the days ``start..end`` only if given (none before the first write)."""
        return self._stored(start, end).select(*SCORE_COLUMNS)

    def _write(self, rows: DataFrame) -> None:
        (
            rows.select(*SCORE_COLUMNS, F.to_date("day").alias(PARTITION))
            .repartition(PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(self.path)
        )

    def replace_days(self, rows: DataFrame, start=None, end=None) -> None:
        """Replace every day present in ``rows``, and all of ``start..end`` if given, with those rows."""
        if start is not None:
            days = F.sequence(F.lit(times.as_date(start)), F.lit(times.as_date(end)))
            empty = self.spark.range(1).select(F.explode(days.cast("array<timestamp_ntz>")).alias("day"))
            rows = rows.select(*SCORE_COLUMNS).unionByName(empty, allowMissingColumns=True)
        self._write(rows)

    def update_scores(self, updates: DataFrame) -> int:
        """Set ``score`` on stored rows matching (alert_event_id, day); insert nothing.

        Several updates of one key must agree, or the job fails.  Returns the number of
        stored rows changed.  Only the days named by the updates are read, and only those
        with a matching row are rewritten.
        """
        shared_dir(self.spark)
        score = F.col("score").cast("int")
        conflict = F.concat(F.lit("different scores for alert "), F.col("alert_event_id"), F.lit(" on "), F.col("day").cast("string"))
        keys = (
            updates.groupBy("alert_event_id", "day")
            .agg(F.min(score).alias("_least"), F.max(score).alias("_new_score"))
            .select("alert_event_id", "day", F.when(F.col("_least") == F.col("_new_score"), F.col("_new_score")).otherwise(
                F.when(F.col("_new_score").isNotNull(), F.raise_error(conflict))).cast("int").alias("_new_score"))
        )
        # One row per calendar day, so bounded by the calendar.
        named = F.broadcast(updates.select(F.to_date("day").alias(PARTITION)).distinct())
        merged = (
            self._stored().join(named, PARTITION, "left_semi")
            .join(keys, ["alert_event_id", "day"], "left")
            .select(
                "alert_event_id", "day", "raw_score",
                F.coalesce("_new_score", "score").alias("score"), F.col("_new_score").isNotNull().alias("_hit"),
            )
        )
        staged = merged.checkpoint(eager=True)
        changed = staged.where("_hit").count()
        if changed:
            day = F.to_date("day").alias("_day")
            hit_days = F.broadcast(staged.where("_hit").select(day).distinct())
            self._write(staged.select("*", day).join(hit_days, "_day", "left_semi"))
        return changed
