"""Taking in searches that ingestion rejected only because their time is an epoch number.

A replay first notes the records it takes, then adds their words to the word table and at last
removes the records from the rejects.  Each step can be repeated: the words of a replay are
added under its name, once.  So a replay that stopped anywhere is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscore.functions import json as js
from trendscore.functions import times
from trendscore.operators import terms as tm
from trendscore.operators.ingest import BAD_TIME
from trendscore.streaming.compaction import StreamedTable
from trendscore.streaming.ingest import DAY_PARTITIONS, HOT_WORD_COLUMNS, clustered

NOTED = "msg_offset bigint, query string, time timestamp_ntz"


def with_epoch_time(rejects: DataFrame) -> DataFrame:
    """Rejected searches whose time is a number of milliseconds, or text of its digits."""
    parsed = js.evaluate_once(rejects.where(F.col("reason") == BAD_TIME), js.parse("value"), "search")
    read = parsed.select(
        "msg_offset", js.text(F.col("search"), "query").alias("query"),
        times.normalize_timestamp(js.text(F.col("search"), "time")).alias("time"),
    )
    return read.where("time is not null")


def _last_replay(table: StreamedTable, folder: str) -> int:
    """Number of the last replay that has noted its records; 0 if there is none."""
    hadoop = table.spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(folder).getFileSystem(table.spark.sparkContext._jsc.hadoopConfiguration())
    number = 0
    while files.exists(hadoop.Path(f"{folder}/{number + 1}/_SUCCESS")):
        number += 1
    return number


def replay_epoch_times(words: StreamedTable, rejects: StreamedTable, dictionary: DataFrame) -> str:
    """Move searches with an epoch time from ``rejects`` to ``words``.

    Returns the name under which ``words.added`` gives the new rows.  A replay that finds no
    record adds nothing.
    """
    folder = f"{rejects.path}_replayed"

    def finish(number: int) -> str:
        noted = words.spark.read.schema(NOTED).parquet(f"{folder}/{number}")
        found = tm.hot_words(tm.tokenize(noted, dictionary, keep=["time"]))
        rows = found.select("time", F.col("token").alias("word"), *times.day_keys(F.col("time")))
        words.append(clustered(rows.select(*HOT_WORD_COLUMNS), DAY_PARTITIONS), f"replay-{number}")
        rejects.remove(noted.select("msg_offset"))
        return f"replay-{number}"

    last = _last_replay(rejects, folder)
    if last:
        finish(last)
    with_epoch_time(rejects.read()).write.mode("overwrite").parquet(f"{folder}/{last + 1}")
    return finish(last + 1)
