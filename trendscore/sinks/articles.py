"""A table of current articles, in which a newer crawl of an article replaces the older one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def first_crawls(articles: DataFrame) -> DataFrame:
    """Accepted articles, each counted as one crawl, as ``newest_crawls`` takes them."""
    return articles.withColumns({"crawls": F.lit(1).cast("long"), "first_seen": F.col("msg_time")})


def newest_crawls(articles: DataFrame) -> DataFrame:
    """One row per article id: the whole record that arrived last, ties by the highest offset.

    ``crawls`` is summed and ``first_seen`` is the earliest, so results can be merged with
    further crawls in any order.  A record with a null or empty id is an article of its own.
    """
    record = [c for c in articles.columns if c not in ("crawls", "first_seen")]
    own = F.when(F.coalesce(F.col("id"), F.lit("")) == "", F.col("msg_offset"))
    return (
        articles.groupBy(F.col("id").alias("_id"), own.alias("_own"))
        .agg(
            F.max_by(F.struct(*record), F.struct("msg_time", "msg_offset")).alias("_newest"),
            F.sum("crawls").alias("crawls"),
            F.min("first_seen").alias("first_seen"),
        )
        .select("_newest.*", "crawls", "first_seen")
    )


class ArticleTable:
    """Current articles under ``path``, one folder per applied batch, the last one being current.

    Every update writes the table anew, which suits hourly or daily batches.  A batch that
    failed midway or is replayed starts from the batch before it, so no crawl counts twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _last_before(self, batch: int | None) -> int | None:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(self.path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        done = [f.getPath() for f in files.listStatus(folder) if files.exists(hadoop.Path(f.getPath(), "_SUCCESS"))]
        numbers = [int(path.getName().removeprefix("batch-")) for path in done]
        return max((n for n in numbers if batch is None or n < batch), default=None)

    def update(self, articles: DataFrame, batch: int) -> None:
        """Apply accepted articles, each record once; batches are numbered in rising order."""
        rows, last = first_crawls(articles), self._last_before(batch)
        if last is not None:
            rows = rows.unionByName(self.spark.read.parquet(f"{self.path}/batch-{last}"))
        newest_crawls(rows).write.mode("overwrite").parquet(f"{self.path}/batch-{batch}")

    def read(self) -> DataFrame:
        """The current articles; fails before the first update."""
        return self.spark.read.parquet(f"{self.path}/batch-{self._last_before(None)}")
