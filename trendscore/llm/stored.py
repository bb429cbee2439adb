"""Intermediate results kept as tables, so that later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendscore.session import new_work_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and read back from the shared work folder.

    Once they are stored, the shuffle files behind them serve nothing and are freed at once;
    otherwise those of all steps would fill the disks together.
    """
    path, conf = new_work_dir(df.sparkSession, "rows"), df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
