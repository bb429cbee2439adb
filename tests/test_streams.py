"""Streaming ingestion equals the batch computation over the same messages."""

from compare import as_multiset

from trendscore.operators import ingest as ig
from trendscore.plans import ingest as batch
from trendscore.sources import tables as tb
from trendscore.streaming import runs


def test_hot_word_stream_equals_batch(spark, small_tables):
    streamed = runs.ingest_hot_words(spark, small_tables).collect()
    want = batch.hot_word_rows(spark, small_tables).drop("msg_time").collect()
    assert as_multiset(streamed) == as_multiset(want)


def test_article_stream_equals_batch(spark, small_tables):
    streamed = runs.ingest_articles(spark, small_tables)
    msgs = tb.read_table(spark, small_tables, tb.ARTICLE_MESSAGES)
    want = ig.article_partition_keys(ig.decode_articles(msgs)).select(*streamed.columns)
    assert as_multiset(streamed.collect()) == as_multiset(want.collect())


def test_raw_terms_and_counts(spark, small_tables):
    names = runs.ingest_raw_terms(spark, small_tables).collect()
    msgs = tb.read_table(spark, small_tables, tb.SEARCH_MESSAGES)
    want = ig.records(msgs).select("value").collect()
    assert as_multiset(names) == as_multiset(want)
    counts = {r.name: r["count"] for r in runs.stream_raw_term_counts(spark, small_tables).collect()}
    expected = {}
    for r in want:
        expected[r.value] = expected.get(r.value, 0) + 1
    assert counts == expected


def test_word_count_monitor_equals_batch(spark, small_tables):
    got = runs.stream_hot_word_counts(spark, small_tables).collect()
    rows = batch.hot_word_rows(spark, small_tables)
    want = rows.groupBy("year", "month", "day", "word").count().collect()
    assert as_multiset(got) == as_multiset(want)


def test_rejects_and_arrivals(spark, small_tables):
    msgs = tb.read_table(spark, small_tables, tb.SEARCH_MESSAGES)
    per_reason = {}
    for r in ig.classify_searches(ig.records(msgs)).collect():
        if r.reason is not None:
            k = (r.msg_time.date(), r.reason)
            per_reason[k] = per_reason.get(k, 0) + 1
    got = {(r.arrival_day, r.reason): r.rejected for r in runs.stream_reject_counts(spark, small_tables).collect()}
    assert got == per_reason
    hours = runs.search_arrivals_per_hour(spark, small_tables).collect()
    assert sum(r.accepted + r.rejected for r in hours) == ig.records(msgs).count()


def test_arrivals_per_hour_exact(spark, small_tables):
    from bruteforce import records, search_verdict

    want = {}
    for r in records(small_tables, "search_messages"):
        hour = r["msg_time"].replace(minute=0, second=0, microsecond=0)
        ok = search_verdict(r["value"])[0] is None
        a, b = want.get(hour, (0, 0))
        want[hour] = (a + ok, b + (not ok))
    got = {r.window_start: (r.accepted, r.rejected) for r in runs.search_arrivals_per_hour(spark, small_tables).collect()}
    assert got == want


def test_search_word_leaderboard_equals_word_rows(spark, small_tables):
    from trendscore.operators import terms as tm

    got = batch.search_word_leaderboard(spark, small_tables).collect()
    want = tm.top_terms(tm.term_counts(batch.hot_word_rows(spark, small_tables))).collect()
    assert as_multiset(got) == as_multiset(want)


def test_monitor_compaction_keeps_totals(spark, small_tables):
    from trendscore.session import new_work_dir
    from trendscore.sources.messages import file_message_stream
    from trendscore.streaming import monitors as mo

    work = new_work_dir(spark, "test-monitor")
    landed = f"{work}/landed"
    msgs = tb.read_table(spark, small_tables, tb.SEARCH_MESSAGES)
    msgs.where("msg_offset % 2 = 0").coalesce(1).write.parquet(landed)
    monitor = mo.raw_term_counts(file_message_stream(spark, landed))
    monitor.start(f"{work}/counts", f"{work}/cp", available_now=True).awaitTermination()
    first = as_multiset(monitor.read_counts(spark, f"{work}/counts").collect())
    assert monitor.compact(spark, f"{work}/counts") is not None
    assert as_multiset(monitor.read_counts(spark, f"{work}/counts").collect()) == first
    msgs.where("msg_offset % 2 = 1").coalesce(1).write.mode("append").parquet(landed)
    monitor.start(f"{work}/counts", f"{work}/cp", available_now=True).awaitTermination()
    got = {r.name: r["count"] for r in monitor.read_counts(spark, f"{work}/counts").collect()}
    want = {}
    for r in ig.records(msgs).select("value").collect():
        want[r.value] = want.get(r.value, 0) + 1
    assert got == want
