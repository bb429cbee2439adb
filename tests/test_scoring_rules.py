"""Decay values, threshold ranks and the 0-100 mapping on worked examples."""

import pytest
from pyspark.sql import functions as F

from trendscore.operators.evidence import decay_value
from trendscore.operators.scoring import normalized_score, rank_positions

DECAY = [
    (80, 0, 0, 10, 1.0, 80.00), (80, 10, 0, 10, 1.0, 40.00), (80, 5, 0, 10, 1.0, 56.57),
    (80, 0, 5, 10, 1.0, 56.57), (80, 5, 5, 10, 1.5, 120.00), (80, 3, 0, 1, 1.0, 10.00),
    (1, 3, 0, 1, 1.0, 0.13), (1, 0, 0, 1, 1.005, 1.01), (80, 365, 0, 10, 1.0, 0.00),
]
RANKS = {1: (1, 1), 7: (1, 1), 8: (2, 1), 12: (2, 1), 13: (3, 1), 29: (6, 1), 30: (6, 2),
         40: (8, 2), 50: (10, 3), 365: (73, 18)}
NORMALIZED = {0: 0, 11: 20, 33: 60, 36: 70, 39: 80, 39.5: 90, 40: 100, 45: 100, -1: -720}


def test_decay_examples(spark):
    df = spark.createDataFrame(DECAY, "base int, age int, lag int, h int, wt double, want double")
    got = df.select(decay_value(F.col("base").cast("double"), F.col("age"), F.col("lag"), F.col("h"), F.col("wt")).alias("v"), "want")
    for r in got.collect():
        assert r.v == pytest.approx(r.want, abs=1e-9)


def test_rank_positions(spark):
    df = spark.createDataFrame([(n,) for n in RANKS], "n long")
    k1, k2 = rank_positions(F.col("n"))
    got = {r.n: (r.k1, r.k2) for r in df.select("n", k1.alias("k1"), k2.alias("k2")).collect()}
    assert got == RANKS


def test_normalized_examples(spark):
    df = spark.createDataFrame([(float(x),) for x in NORMALIZED], "raw double")
    got = {r.raw: r.s for r in df.select("raw", normalized_score(F.col("raw"), F.lit(33.0), F.lit(39.0), F.lit(40.0)).alias("s")).collect()}
    assert got == {float(k): v for k, v in NORMALIZED.items()}
    zeros = spark.createDataFrame([(0.0,)], "raw double").select(
        normalized_score(F.col("raw"), F.lit(0.0), F.lit(0.0), F.lit(0.0)).alias("s"))
    assert zeros.first().s == 0
    single = spark.createDataFrame([(5.0,)], "raw double").select(
        normalized_score(F.col("raw"), F.lit(5.0), F.lit(5.0), F.lit(5.0)).alias("s"))
    assert single.first().s == 60
