"""Distributed row numbering and salted top-k agree with plain window functions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendscore.operators.topk import number_rows, top_k_per_group


def _skewed(spark):
    # One hot group holding most rows, several small ones, ties broken by id.
    hot = spark.range(0, 3000).select(F.lit("hot").alias("g"), (F.col("id") % 17).alias("v"), "id")
    cold = spark.range(3000, 3100).select((F.col("id") % 7).cast("string").alias("g"), (F.col("id") % 5).alias("v"), "id")
    return hot.unionByName(cold).repartition(6)


def test_number_rows_matches_row_number(spark):
    df = _skewed(spark)
    order = [F.desc("v"), F.asc("id")]
    want = df.select("*", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rn"))
    got = number_rows(df, ["g"], order, name="rn")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    total = number_rows(df, [], order, name="rn")
    want_all = df.select("*", F.row_number().over(Window.orderBy(*order)).alias("rn"))
    assert sorted(map(tuple, total.collect())) == sorted(map(tuple, want_all.select(*total.columns).collect()))


def test_salted_top_k(spark):
    df = _skewed(spark)
    order = [F.desc("v"), F.asc("id")]
    got = top_k_per_group(df, ["g"], order, 5, salt=F.col("id"), salts=4)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("*", F.row_number().over(w).alias("rank")).where("rank <= 5")
    assert sorted(map(tuple, got.select("g", "v", "id", "rank").collect())) == sorted(
        map(tuple, want.select("g", "v", "id", "rank").collect())
    )
