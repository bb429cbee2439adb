"""Top-k rows per group that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscore.session import shared_dir

DEFAULT_SALTS = 16


def top_k_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    k: int,
    salt: Column,
    salts: int = DEFAULT_SALTS,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group of ``keys`` by ``order``, numbered 1..k.

    Rows are first ranked within (keys, salt bucket), keeping k per bucket, so
    a group holding a large share of the rows is spread over ``salts`` tasks;
    the final ranking sees at most ``salts * k`` rows per group.  ``order``
    must be a total order for the result to be deterministic.
    """
    bucket = F.pmod(F.xxhash64(salt), F.lit(salts))
    pre = Window.partitionBy(*keys, "_salt").orderBy(*order)
    kept = (
        df.withColumn("_salt", bucket)
        .withColumn("_pre", F.row_number().over(pre))
        .where(F.col("_pre") <= k)
        .drop("_pre")
    )
    final = Window.partitionBy(*keys).orderBy(*order)
    return (
        kept.withColumn(rank_name, F.row_number().over(final))
        .where(F.col(rank_name) <= k)
        .drop("_salt")
    )


def number_rows(df: DataFrame, keys: list[str], order: list[Column], name: str = "rownum") -> DataFrame:
    """row_number() over (partition by keys order by order), without one task per group.

    Rows are range-partitioned by (keys, order) and sorted within partitions,
    so a group larger than a task's share spans several partitions.  Each row
    gets its position inside its partition (``monotonically_increasing_id``
    carries the partition id in its upper bits) plus the number of rows of its
    group in earlier partitions, read from a table with at most one row per
    (partition, group) present in it.  ``order`` must be a total order.  The
    tagged rows are checkpointed: each computation of a range partitioning
    samples its own split points, so positions and offsets must come from one.
    """
    shared_dir(df.sparkSession)
    key_cols = [F.col(k) for k in keys]
    ordered = df.repartitionByRange(*key_cols, *order).sortWithinPartitions(*key_cols, *order)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    ).checkpoint()
    first = tagged.groupBy("_part", *keys).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = first.select(
        "_part", *keys, "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before")
    )
    out = tagged.join(offsets, ["_part", *keys])
    return out.select(
        *df.columns,
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int").alias(name),
    )
