"""Steps stored on the way free the disk that computing them took."""

from pyspark.sql import functions as F

from trendscore.llm.stored import stored


def shuffles(spark):
    """Numbers of the shuffles whose files are kept."""
    known = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().keys().mkString(",")
    return {int(k) for k in known.split(",") if k}


def test_shuffle_files_go_once_rows_are_stored(spark):
    before = shuffles(spark)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert not shuffles(spark) - before
    assert rows.count() == 7 and rows.agg(F.sum("count")).first()[0] == 1000


def test_other_queries_keep_the_setting(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    stored(spark.range(3))
    assert spark.conf.get(key) == before
