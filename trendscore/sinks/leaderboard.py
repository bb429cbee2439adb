"""Publishing a leaderboard: one overwrite replaces the whole published table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_files(board: DataFrame, path: str) -> None:
    """Replace the leaderboard stored at ``path`` (Parquet) in one overwrite."""
    board.write.mode("overwrite").parquet(path)


def publish_jdbc(board: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 200) -> None:
    """Replace a database leaderboard table in one overwrite through JDBC.

    ``truncate`` keeps the table definition; rows go in batches of ``batch_size``.
    Needs the database's JDBC driver on the classpath.
    """
    (
        board.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )
