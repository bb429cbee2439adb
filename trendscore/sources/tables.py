"""Catalog of the stored tables and a size-checked broadcast for dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables the jobs read.  Each is one Parquet data set named <name>.parquet
# in a tables folder.
SEARCH_MESSAGES = "search_messages"
ARTICLE_MESSAGES = "article_messages"
HOT_WORDS = "hot_words"
EVENT_DOCUMENTS = "event_documents"
EVENT_ROWS = "event_rows"
ALERT_EVENTS = "alert_events"
INDICATION_RULES = "indication_rules"
ELEMENT_RULES = "element_rules"
ALERT_DAILY_SCORES = "alert_daily_scores"
SEARCH_DICTIONARY = "search_dictionary"

# Dimension tables at or below this many rows are broadcast; larger ones are
# joined with a shuffle (and AQE may still switch to broadcast at run time).
BROADCAST_MAX_ROWS = 2_000_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    bound_by: DataFrame | None = None,
    rows_per_bound_row: int = 1,
) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check counts ``df`` itself, or -- when ``df`` is derived and at most
    ``rows_per_bound_row`` rows come from each row of a simpler input -- that
    input (``bound_by``), which proves the same bound more cheaply.  A side
    above the bound is returned unchanged so the planner shuffles it.
    """
    source = df if bound_by is None else bound_by
    n = source.agg(F.count(F.lit(1)).alias("n")).first()["n"] * rows_per_bound_row
    return F.broadcast(df) if n <= max_rows else df
