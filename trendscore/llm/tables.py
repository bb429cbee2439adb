"""Names of the corpus tables; each is one Parquet data set in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"
BENCHMARK = "benchmark"
EMBEDDINGS = "embeddings"


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
