"""Score store, document store and resumable scoring."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from builders import DOCS, SCORES, indication, rule
from compare import as_multiset

from trendscore.plans import score_store as ss
from trendscore.plans import scoring
from trendscore.plans.scoring import ScoringTables
from trendscore.session import new_work_dir
from trendscore.sinks.documents import DocumentStore
from trendscore.sinks.scores import ScoreStore

D1, D2, D3 = dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 2), dt.datetime(2019, 1, 3)


@pytest.fixture()
def store(spark):
    return ScoreStore(spark, new_work_dir(spark, f"test-scores-{uuid.uuid4().hex[:6]}"))


def test_replace_days_is_idempotent_and_whole(spark, store):
    rows = spark.createDataFrame(
        [("a", D1, 1.0, 1), ("b", D1, 2.0, 2), ("a", D2, 3.0, 3), ("a", D2, 3.0, 3)], SCORES
    )
    store.replace_days(rows)
    store.replace_days(rows.where("day = TIMESTAMP_NTZ'2019-01-01 00:00:00'"))
    fewer = spark.createDataFrame([("c", D1, 9.0, 9)], SCORES)
    store.replace_days(fewer)
    got = as_multiset(store.read().collect())
    assert got == as_multiset([("c", D1, 9.0, 9), ("a", D2, 3.0, 3), ("a", D2, 3.0, 3)])


def test_update_scores_never_inserts(spark, store):
    store.replace_days(spark.createDataFrame([("a", D1, 1.0, 1), ("b", D1, 2.0, None), ("a", D3, 5.0, 5)], SCORES))
    updates = spark.createDataFrame([("b", D1, 7), ("zz", D2, 5), ("zz", D1, 4)], "alert_event_id string, day timestamp_ntz, score int")
    assert store.update_scores(updates) == 1
    got = as_multiset(store.read().collect())
    assert got == as_multiset([("a", D1, 1.0, 1), ("b", D1, 2.0, 7), ("a", D3, 5.0, 5)])


def test_document_upsert_keeps_other_fields(spark):
    docs = spark.createDataFrame(
        [("445", "2019-01-01 00:00:00", [indication("i", "A", "r", [rule("x", 1.0)])]),
         ("446", "2019-01-02 00:00:00", None)],
        DOCS,
    ).withColumn("note", F.lit("keep"))
    store = DocumentStore(spark, new_work_dir(spark, "test-docs"), buckets=4)
    store.load(docs)
    upd = spark.createDataFrame(
        [("445", "2019-02-01 00:00:00", []), ("new", "2019-03-01 00:00:00", [])], DOCS
    )
    store.upsert(upd)
    store.upsert(upd)
    got = {r.event_id: (r.pub_date, len(r.indications or []), r.note) for r in store.read().collect()}
    assert got == {
        "445": ("2019-02-01 00:00:00", 0, "keep"),
        "446": ("2019-01-02 00:00:00", 0, "keep"),
        "new": ("2019-03-01 00:00:00", 0, None),
    }


@pytest.mark.parametrize("reopened_with", [{}, {"buckets": 6}])
def test_reopened_store_keeps_its_buckets(spark, reopened_with):
    path = new_work_dir(spark, "test-docs")
    docs = spark.range(200).select(F.col("id").cast("string").alias("event_id"), F.lit("2019-01-01 00:00:00").alias("pub_date"))
    docs = docs.withColumn("indications", F.array().cast(DOCS.split("indications ", 1)[1]))
    DocumentStore(spark, path, buckets=5).load(docs)
    update = docs.where("event_id = '7'").withColumn("pub_date", F.lit("2019-05-05 00:00:00"))
    DocumentStore(spark, path, **reopened_with).upsert(update)
    got = [(r.event_id, r.pub_date[:7]) for r in DocumentStore(spark, path).read().collect()]
    assert sorted(got) == sorted((str(i), "2019-05" if i == 7 else "2019-01") for i in range(200))


def test_chunked_resumable_scoring_equals_one_plan(spark, data_dir, store):
    tables = str(data_dir / "sf0.001")
    t = ScoringTables.read(spark, tables)
    start, end = dt.date(2018, 1, 1), dt.date(2018, 1, 20)
    store.replace_days(t.stored_scores)
    first = ss.run_daily_scoring(spark, tables, store, start, end, chunk_days=7, max_chunks=1)
    assert first["chunks"] == 1
    rest = ss.run_daily_scoring(spark, tables, store, start, end, chunk_days=7)
    assert rest["chunks"] == 2
    again = ss.run_daily_scoring(spark, tables, store, start, end, chunk_days=7)
    assert again["chunks"] == 3  # a finished range is computed anew
    lo, hi = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 20)
    stored = [r for r in store.read().collect() if lo <= r.day <= hi]
    want = scoring.daily_alert_scores(spark, tables, start, end).collect()
    assert as_multiset(stored) == as_multiset(want)
    untouched = [r for r in store.read().collect() if r.day < lo]
    assert as_multiset(untouched) == as_multiset(t.stored_scores.collect())


@pytest.fixture()
def few_days(spark, data_dir):
    """Tables, a range of days and what scoring it from scratch gives."""
    tables = str(data_dir / "sf0.001")
    start, end = dt.date(2018, 3, 1), dt.date(2018, 3, 9)
    return tables, start, end, as_multiset(scoring.daily_alert_scores(spark, tables, start, end).collect())


def test_stopped_backfill_leaves_no_raw_days(spark, store, few_days):
    tables, start, end, want = few_days
    store.replace_days(ScoringTables.read(spark, tables).stored_scores)
    ss.run_daily_scoring(spark, tables, store, start, end, chunk_days=3, max_chunks=1, raw_only=True)
    assert {r.score for r in store.read(start, end).collect()} == {0}
    assert ss.run_daily_scoring(spark, tables, store, start, end, chunk_days=5)["chunks"] == 2
    assert as_multiset(store.read(start, end).collect()) == want


def test_interrupted_rerun_resumes(spark, store, few_days):
    tables, start, end, want = few_days
    store.replace_days(ScoringTables.read(spark, tables).stored_scores)
    ss.run_daily_scoring(spark, tables, store, start, end, chunk_days=9)
    done = [ss.run_daily_scoring(spark, tables, store, start, end, chunk_days=4, max_chunks=1)["score_rows"] for _ in range(3)]
    alerts = ScoringTables.read(spark, tables).alerts.count()
    assert done == [4 * alerts, 4 * alerts, alerts]
    assert as_multiset(store.read(start, end).collect()) == want


def test_replaced_range_loses_days_without_new_rows(spark, store):
    store.replace_days(spark.createDataFrame([("a", D1, 1.0, 1), ("a", D2, 2.0, 2), ("a", D3, 3.0, 3)], SCORES))
    store.replace_days(spark.createDataFrame([("b", D1, 9.0, 9)], SCORES), "2019-01-01", "2019-01-02")
    assert as_multiset(store.read().collect()) == as_multiset([("b", D1, 9.0, 9), ("a", D3, 3.0, 3)])


def test_conflicting_updates_fail(spark, store):
    store.replace_days(spark.createDataFrame([("a", D1, 1.0, 1), ("a", D1, 4.0, None)], SCORES))
    schema = "alert_event_id string, day timestamp_ntz, score int"
    with pytest.raises(Exception, match="different scores"):
        store.update_scores(spark.createDataFrame([("a", D1, 7), ("a", D1, 8)], schema))
    assert store.update_scores(spark.createDataFrame([("a", D1, 7), ("a", D1, 7)], schema)) == 2
    assert as_multiset(store.read().collect()) == as_multiset([("a", D1, 1.0, 7), ("a", D1, 4.0, 7)])


def test_changed_documents_rescore_like_a_fresh_run(spark, data_dir, store, monkeypatch):
    tables = str(data_dir / "sf0.001")
    t = ScoringTables.read(spark, tables)
    start, end = dt.date(2018, 3, 1), dt.date(2018, 3, 9)
    documents = DocumentStore(spark, new_work_dir(spark, "test-docs"), buckets=2)
    # Earlier versions: some documents are missing, others name another alert.
    alert = t.alerts.agg(F.min("id")).first()[0]
    other = F.transform("indications", lambda i: i.withField("alertEventId", F.lit(alert)))
    part = F.pmod(F.xxhash64("event_id"), F.lit(9))
    documents.load(t.documents.where(part > 1).withColumn("indications", F.when(part == 2, other).otherwise(F.col("indications"))))
    store.replace_days(t.stored_scores)
    ss.run_daily_scoring(spark, tables, store, start, end, chunk_days=9, documents=documents)
    late = t.documents.where(part <= 2)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(ss, "score_chunk", stop)
        ss.rescore_changes(spark, tables, store, documents, late, start, end)
    ss.rescore_changes(spark, tables, store, documents, late, start, end)
    want = scoring.daily_alert_scores(spark, tables, start, end).collect()
    assert as_multiset(store.read(start, end).collect()) == as_multiset(want)
    assert documents.read().count() == t.documents.count()


def test_write_back_uses_last_scored_day(spark, data_dir):
    from daymodel import Model

    tables = str(data_dir / "sf0.001")
    start, end = dt.date(2019, 6, 1), dt.date(2019, 6, 30)
    model = Model(tables)
    t = ScoringTables.read(spark, tables)
    got = {(r.event_id, r.pos): r.score for r in ss.last_scored_values(t, start, end).collect()}
    lo = dt.datetime(2019, 6, 1) - dt.timedelta(days=365)
    hi = dt.datetime(2019, 6, 30)
    want = {}
    for ind in model.indications:
        p = ind[2]
        if p is None or not (lo < p <= hi):
            continue
        d0 = p if p.time() == dt.time() else dt.datetime.combine(p.date() + dt.timedelta(days=1), dt.time())
        last = min(hi, d0 + dt.timedelta(days=364))
        want[(ind[0], ind[1])] = float(model.value(ind, last))
    assert got == pytest.approx(want)
    docs = ss.rescored_documents(t, start, end).collect()
    assert {r.event_id for r in docs} >= {k[0] for k in want}


def test_daily_scoring_job_stores_what_it_computes(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    start, end = dt.date(2019, 3, 1), dt.date(2019, 3, 4)
    stored = scoring.daily_alert_scores_job(spark, tables, start, end).collect()
    want = scoring.daily_alert_scores(spark, tables, start, end).collect()
    assert as_multiset(stored) == as_multiset(want)
    raw = scoring.backfill_raw_scores_job(spark, tables, start, end).collect()
    assert as_multiset(raw) == as_multiset(scoring.backfill_raw_scores(spark, tables, start, end).collect())


def test_rescored_documents_carry_last_day_scores(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    t = ScoringTables.read(spark, tables)
    start, end = dt.date(2019, 3, 1), dt.date(2019, 3, 4)
    values = {(r.event_id, r.pos): r.score for r in ss.last_scored_values(t, start, end).collect()}
    docs = ss.rescored_documents(t, start, end).collect()
    seen = {}
    for d in docs:
        for pos, ind in enumerate(d.indications):
            assert ind is not None and ind.id is not None
            seen[(d.event_id, pos)] = ind.score
    assert seen == pytest.approx(values)


def test_published_leaderboards_equal_computed(spark, data_dir):
    from trendscore.plans import words

    tables = str(data_dir / "sf0.01")
    assert as_multiset(words.hot_word_leaderboard_job(spark, tables).collect()) == as_multiset(
        words.hot_word_leaderboard(spark, tables).collect()
    )
    assert as_multiset(words.term_leaderboard_job(spark, tables).collect()) == as_multiset(
        words.term_leaderboard(spark, tables).collect()
    )


def test_rerun_score_days_replaces_only_its_days(spark, data_dir):
    from trendscore.plans import reports

    tables = str(data_dir / "sf0.001")
    start, end = dt.date(2017, 12, 20), dt.date(2018, 1, 5)
    out = reports.rerun_score_days(spark, tables, start, end).collect()
    lo, hi = dt.datetime(2017, 12, 20), dt.datetime(2018, 1, 5)
    inside = [r for r in out if lo <= r.day <= hi]
    outside = [r for r in out if not lo <= r.day <= hi]
    assert as_multiset(inside) == as_multiset(scoring.daily_alert_scores(spark, tables, start, end).collect())
    stored = ScoringTables.read(spark, tables).stored_scores.collect()
    assert as_multiset(outside) == as_multiset([r for r in stored if not lo <= r.day <= hi])


def test_a_large_bucket_is_written_by_many_tasks(spark, tmp_path):
    docs = spark.range(0, 20000, 1, 12).selectExpr(
        "sha2(cast(id as string), 256) event_id", "'2019-01-01 00:00:00' pub_date", "array(named_struct('id', id)) indications"
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "100KB")
    try:
        store = DocumentStore(spark, str(tmp_path / "documents"), buckets=1)
        store.load(docs)
    finally:
        spark.conf.unset(size)
    assert store.read().count() == 20000
    rows = store.read().groupBy(F.input_file_name()).count().collect()
    assert len(rows) >= 8 and max(row["count"] for row in rows) <= 4000


def test_upsert_does_not_shuffle_the_documents_by_bucket(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(str(i), "2019-01-01 00:00:00", []) for i in range(20)] + [("no date", None, None)], DOCS)
    store = DocumentStore(spark, str(tmp_path / "documents"), buckets=4)
    store.load(docs)
    plans, frame, checkpoint = [], type(docs), type(docs).checkpoint

    def planned(df, *args, **kw):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **kw)

    monkeypatch.setattr(frame, "checkpoint", planned)
    # As with large tables, nothing is broadcast by its size.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        store.upsert(spark.createDataFrame([("3", None, None), ("new", "2019-02-01 00:00:00", [])], DOCS))
    finally:
        spark.conf.set(threshold, before)
    assert len(plans) == 1 and "BroadcastHashJoin [doc_bucket" in plans[0]
    got = {r.event_id: (r.pub_date, r.indications) for r in store.read().collect()}
    assert got == {r.event_id: (r.pub_date, r.indications) for r in docs.collect()} | {"3": (None, None), "new": ("2019-02-01 00:00:00", [])}
