"""The shared work folder follows the session's checkpoint settings."""

from trendscore.session import new_work_dir, shared_dir


def test_shared_dir_is_stable_and_reachable(spark):
    first = shared_dir(spark)
    assert first == shared_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(first.rstrip("/"))
