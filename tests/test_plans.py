"""Physical plans have the shape the jobs rely on at scale."""

from trendscore.plans import ingest, scoring, words


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_backfill_prunes_and_broadcasts(spark, small_tables):
    p = plan(scoring.backfill_raw_scores(spark, small_tables, "2019-03-01", "2019-03-31"))
    assert "GreaterThan(pub_date,2018-03-01 00:00:00)" in p
    assert "LessThanOrEqual(pub_date,2019-03-31 00:00:00)" in p
    assert "BroadcastHashJoin" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "name:string,desc:string,baseScoreWeight" not in p


def test_history_scan_pushes_the_day_range(spark, small_tables):
    p = plan(scoring.score_history_scan(spark, small_tables))
    assert "GreaterThan(day,2016-06-30T00:00)" in p and "LessThanOrEqual(day,2017-06-30T00:00)" in p


def test_top_k_is_take_ordered(spark, small_tables):
    assert "TakeOrderedAndProject" in plan(words.hot_word_leaderboard(spark, small_tables))


def test_word_splitting_is_arrow_batched(spark, small_tables):
    p = plan(ingest.tokenize_queries(spark, small_tables))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    from compare import as_multiset

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(as_multiset(
                scoring.daily_alert_scores(spark, small_tables, "2018-01-01", "2018-01-10").collect()
                + words.term_leaderboard(spark, small_tables).collect()
            ))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_the_session_time_zone(spark, small_tables):
    from compare import as_multiset

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(as_multiset(
                scoring.daily_alert_scores(spark, small_tables, "2019-03-01", "2019-03-05").collect()
                + ingest.decode_articles(spark, small_tables).drop("tokens").collect()
                + ingest.validate_event_times(spark, small_tables).collect()
            ))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
