"""Reading the settings tables and stored scores from a relational database.

The scoring operators take DataFrames, so settings may come from Parquet
tables or, as here, over JDBC.  The score-history read splits the 365-day
window into one predicate per month, so it runs as parallel tasks instead of
one connection reading the whole window.  Needs the database's JDBC driver on
the classpath.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trendscore.functions import times
from trendscore.operators.evidence import WINDOW_DAYS


def jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A whole settings table (alert events, indication rules, element rules)."""
    return spark.read.jdbc(url, table, properties=properties or {})


def month_predicates(column: str, lo: dt.datetime, hi: dt.datetime) -> list[str]:
    """``lo < column <= hi`` split into month-sized, non-overlapping predicates."""
    fmt = "%Y-%m-%d %H:%M:%S"
    bounds = [lo]
    cursor = dt.datetime(lo.year, lo.month, 1)
    while True:
        cursor = dt.datetime(cursor.year + (cursor.month == 12), cursor.month % 12 + 1, 1)
        if cursor >= hi:
            break
        bounds.append(cursor)
    bounds.append(hi)
    return [
        f"{column} > '{a.strftime(fmt)}' AND {column} <= '{b.strftime(fmt)}'"
        for a, b in zip(bounds[:-1], bounds[1:])
    ]


def score_history(spark: SparkSession, url: str, table: str, as_of, properties: dict | None = None) -> DataFrame:
    """Stored daily scores with as_of - 365 days < day <= as_of, read in parallel by month."""
    hi = times.as_datetime(as_of)
    lo = hi - dt.timedelta(days=WINDOW_DAYS)
    return spark.read.jdbc(url, table, predicates=month_predicates("day", lo, hi), properties=properties or {})
