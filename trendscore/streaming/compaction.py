"""Maintenance of tables that streams write: merging small files, adding and removing rows.

The stream's own folder and its commit log are left alone, so streams go on writing.
Each change writes new files to a folder of its own and then records, in one small file,
which files they stand for.  Until that record exists readers see the old files, and from
then on the new ones; a run stopped midway changes nothing.  Replaced files stay on disk
and are no longer read.  Make one change to a table at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscore.sources.tables import broadcast_if_small

TARGET_BYTES = 128 << 20
RECORD = "file string, replaced boolean"


def among(column: str, names: Iterable[str]) -> Column:
    """Whether a column is one of many names, as one SQL text: thousands of literals take seconds to build."""
    quoted = ["'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'" for name in names]
    return F.expr(f"{column} in ({', '.join(quoted)})") if quoted else F.lit(False)


class StreamedTable:
    """A table that a stream writes to ``path``, with merged files in ``<path>_compacted``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: list[str]):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.partition_by = partition_by
        self.merged_path = f"{self.path}_compacted"

    def _last_record(self) -> int:
        """Number of the last complete compaction; 0 if there is none."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(f"{self.merged_path}/_records")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return 0
        done = [f.getPath() for f in files.listStatus(folder) if files.exists(hadoop.Path(f.getPath(), "_SUCCESS"))]
        return max((int(path.getName()) for path in done), default=0)

    def _recorded(self) -> tuple[list[str], list[str]]:
        """The merged files in use, and the stream's files that they replace."""
        last = self._last_record()
        rows = self.spark.read.schema(RECORD).parquet(f"{self.merged_path}/_records/{last}").collect() if last else []
        return [row.file for row in rows if not row.replaced], [row.file for row in rows if row.replaced]

    def read(self) -> DataFrame:
        """The table's rows."""
        return self._rows(*self._recorded()).drop("_file", "_bytes")

    def _rows(self, merged: list[str], replaced: list[str]) -> DataFrame:
        """All rows with the name and size of their file; Spark skips the other files unread."""
        file = "_metadata.file_path"
        location = [F.col(file).alias("_file"), F.col("_metadata.file_size").alias("_bytes")]
        read = self.spark.read.schema(self.schema)
        rows = read.parquet(self.path).where(~among(file, replaced)).select("*", *location)
        if merged:
            rows = rows.unionByName(read.parquet(self.merged_path).where(among(file, merged)).select("*", *location).drop("_run"))
        return rows

    def files(self) -> DataFrame:
        """Partition, bytes and rows of every file in use, without reading a column of data."""
        rows = self._rows(*self._recorded())
        return rows.groupBy(*self.partition_by, "_file", "_bytes").agg(F.count(F.lit(1)).alias("rows"))

    def partitions(self, files: DataFrame | None = None) -> DataFrame:
        """Rows, files and bytes of every partition, of the given ``files`` or those in use now."""
        return (self.files() if files is None else files).groupBy(*self.partition_by).agg(
            F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("_bytes").alias("bytes")
        )

    def compact(self, target_bytes: int = TARGET_BYTES, files: DataFrame | None = None) -> int:
        """Merge the files of every partition that has more than its bytes need.

        ``files`` can be a checkpoint of ``files()`` taken since the table's last change other
        than by its stream; then the table isn't searched again.  Only files that are merged
        are read.  Returns their number.
        """
        files = self.files().checkpoint() if files is None else files
        needed = F.ceil(F.col("bytes") / target_bytes).cast("int")
        crowded = self.partitions(files).where(F.col("files") > needed).select(
            *[F.col(c).alias(f"_{c}") for c in self.partition_by], needed.alias("_needed")
        ).checkpoint()
        same = F.lit(True)
        for column in self.partition_by:
            same &= F.col(column).eqNullSafe(F.col(f"_{column}"))
        crowded = broadcast_if_small(crowded)
        old = {row[0] for row in files.join(crowded, same).select("_file").collect()}
        if not old:
            return 0
        moved = self._rows(*self._recorded()).where(among("_file", old)).join(crowded, same)
        spread = F.pmod(F.xxhash64("_file"), F.col("_needed"))
        self._replace(old, moved.repartition(*self.partition_by, spread), self._next_run())
        return len(old)

    def _next_run(self) -> str:
        return f"{self._last_record() + 1}-{self.spark.sparkContext.applicationId}"

    def _replace(self, old: set[str], rows: DataFrame, run: str) -> None:
        """Write ``rows`` as the files of ``run`` and let them stand for the ``old`` files."""
        merged, replaced = self._recorded()
        path = f"{self.merged_path}/_run={run}"
        rows.drop("_file", "_bytes", "_needed").write.mode("overwrite").partitionBy(*self.partition_by).parquet(path)
        new = self.spark.read.schema(self.schema).parquet(path).select("_metadata.file_path").distinct().collect()
        record = [(f, False) for f in [*(row[0] for row in new), *merged] if f not in old]
        record += [(f, True) for f in {*replaced, *old.difference(merged)}]
        target = f"{self.merged_path}/_records/{self._last_record() + 1}"
        self.spark.createDataFrame(record, RECORD).coalesce(1).write.mode("overwrite").parquet(target)

    def append(self, rows: DataFrame, run: str) -> None:
        """Add ``rows`` under the name ``run``; a run that is already in the table adds nothing."""
        if self._last_record():
            every = self.spark.read.schema(RECORD).parquet(f"{self.merged_path}/_records/*")
            if not every.where(F.col("file").contains(f"/_run={run}/")).isEmpty():
                return
        self._replace(set(), rows, run)

    def added(self, run: str) -> DataFrame:
        """The rows that ``append`` added under the name ``run``."""
        return self.spark.read.schema(self.schema).parquet(f"{self.merged_path}/_run={run}")

    def remove(self, keys: DataFrame) -> None:
        """Remove the rows that have the values of some row of ``keys`` in its columns."""
        rows = self._rows(*self._recorded())
        old = {row[0] for row in rows.join(keys, keys.columns, "left_semi").select("_file").distinct().collect()}
        if old:
            kept = rows.where(among("_file", old)).join(keys, keys.columns, "left_anti")
            self._replace(old, kept.select(*rows.columns), self._next_run())
