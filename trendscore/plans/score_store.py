"""Scoring jobs that maintain the score store and the document store.

``run_daily_scoring`` works through a range of days in chunks.  Each chunk computes its raw
scores, compares them with the stored history, which holds every earlier chunk, and replaces
the chunk's days.  The run log records finished chunks, so a restart resumes from
the first incomplete one; a chunk that was half written is simply replaced.  Results equal
scoring the days one by one, storing each day before the next is scored.

``rescore_changes`` brings scores up to date after documents came in late or were revised.
It scores only the alerts that these documents concern, from the first day they can change.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscore.functions import times
from trendscore.operators import evidence as ev
from trendscore.operators import scoring as sc
from trendscore.operators.day_counts import COUNTS, scored_day_counts
from trendscore.plans.run_log import RunLog
from trendscore.plans.scoring import ScoringTables, score_range
from trendscore.session import new_work_dir, shared_dir
from trendscore.sinks.documents import REPLACED, DocumentStore, buckets_for
from trendscore.sinks.scores import SCORE_COLUMNS, ScoreStore
from trendscore.sources.documents import documents_in_range

log = logging.getLogger(__name__)

# Kinds of runs.  A raw backfill leaves score 0, so it never counts as daily scoring.
DAILY, RAW, CHANGES = "daily", "raw", "changes"
PENDING = "_changes"


def score_chunk(t: ScoringTables, stored: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Scores of ``start..end`` against the stored days before."""
    raw = sc.daily_raw_scores(t.inputs_for_days(start, end), t.alerts, start, end)
    return sc.score_days(raw, stored, t.alerts, start)


def _store_chunk(t: ScoringTables, inputs: DataFrame, store: ScoreStore, start: dt.date, end: dt.date, raw_only: bool) -> int:
    """Score the days and replace them in the store; returns the number of rows.

    Raw scores are stored in the shared folder before they are compared with the history,
    so the score store never holds a day that is only half scored.
    """
    raw = sc.daily_raw_scores(inputs, t.alerts, start, end).checkpoint()
    if raw_only:
        store.replace_days(raw, start, end)
    else:
        before = store.read(start - dt.timedelta(days=ev.WINDOW_DAYS), start - dt.timedelta(days=1))
        store.replace_days(sc.score_days(raw, before, t.alerts, start), start, end)
    return raw.count()


def _log_counts(t: ScoringTables, store: ScoreStore, start: dt.date, end: dt.date) -> None:
    """Log the row counts of each scored day."""
    before = store.read(start - dt.timedelta(days=ev.WINDOW_DAYS), start - dt.timedelta(days=1))
    for day in scored_day_counts(t.documents, t.alerts, before, start, end).orderBy("day").collect():
        log.info("scored %s: %s", day.day.date(), ", ".join(f"{day[c]} {c}" for c in COUNTS))


def run_daily_scoring(
    spark: SparkSession,
    tables_dir: str,
    store: ScoreStore,
    start=None,
    end=None,
    chunk_days: int = 31,
    max_chunks: int | None = None,
    documents: DocumentStore | None = None,
    raw_only: bool = False,
) -> dict:
    """Score ``start..end`` into ``store``, resuming an unfinished run after its last chunk.

    Returns the number of chunks and score rows of this call, and logs the row counts of
    each scored day.  ``max_chunks`` stops early (the next call resumes).  With
    ``documents``, evidence is read from that store and, at the end, its indications get
    their decayed scores.  ``raw_only`` stores raw scores with score 0 (a backfill).
    A finished range is scored anew: documents may have come in since.
    """
    shared_dir(spark)
    t = ScoringTables.read(spark, tables_dir)
    if documents is not None:
        t = replace(t, documents=documents.read())
    s, e = score_range(t, start, end)
    kind, runs = RAW if raw_only else DAILY, RunLog(spark, store.path)
    run, day = runs.resume_or_begin(kind, s, e)
    counts, first = {"chunks": 0, "score_rows": 0}, day
    # The evidence of all chunks is typed and looked up once.
    inputs = t.inputs_for_days(day, e).checkpoint() if day <= e else None
    while day <= e and (max_chunks is None or counts["chunks"] < max_chunks):
        last = min(e, day + dt.timedelta(days=chunk_days - 1))
        counts["score_rows"] += _store_chunk(t, inputs, store, day, last, raw_only)
        runs.chunk_done(run, kind, s, e, last)
        log.info("stored the scores of %s..%s", day, last)
        counts["chunks"] += 1
        day = last + dt.timedelta(days=1)
    if counts["chunks"] and log.isEnabledFor(logging.INFO):
        _log_counts(t, store, first, day - dt.timedelta(days=1))
    if day > e:
        if documents is not None:
            write_back_scores(t, documents, s, e)
        runs.finish(run, kind, s, e)
    return counts


# ------------------------------------------------------------ changed documents


def _concerned(documents: DataFrame, alerts: DataFrame) -> DataFrame:
    """(alert_event_id, first_day): the alerts that documents bear on, and since when."""
    found = ev.flatten_indications(documents).where("pub_date is not null")
    ids = alerts.select(F.col("id").alias("alert_event_id")).distinct()
    first = found.groupBy("alert_event_id").agg(F.min(sc.first_window_day(F.col("pub_date"))).alias("first_day"))
    return first.join(ids, "alert_event_id", "left_semi")


def rescore_changes(
    spark: SparkSession, tables_dir: str, store: ScoreStore, documents: DocumentStore, updates: DataFrame, start, end
) -> int:
    """Upsert late and revised documents and bring the scored range ``start..end`` up to date.

    Afterwards the stores hold what scoring the whole range with the new documents gives.
    Only the alerts that an old or new version of a document bears on are scored again, from
    its first day in the window on.  What is to be scored is stored before the first
    document changes, so a call that stopped midway is made good by the next one.
    Returns the number of alerts scored.
    """
    shared_dir(spark)
    t = ScoringTables.read(spark, tables_dir)
    s, e = times.as_date(start), times.as_date(end)
    runs, pending = RunLog(spark, store.path), f"{store.path}/{PENDING}"
    open_runs = runs.unfinished(CHANGES)
    run, _ = runs.resume_or_begin(CHANGES, s, e)
    changed = updates.select("event_id").distinct()
    before = documents.read().join(changed, "event_id", "left_semi")
    news = _concerned(before.select("event_id", *REPLACED).unionByName(updates.select("event_id", *REPLACED)), t.alerts)
    part = f"{pending}/{new_work_dir(spark, 'part').rsplit('/', 1)[1]}"
    news.withColumn("run", F.lit(run)).write.parquet(part)

    documents.upsert(updates)

    # One row per alert and call; earlier calls count if they did not end.
    concerned = (
        spark.read.parquet(f"{pending}/part-*").where(F.col("run").isin([run, *open_runs]))
        .groupBy("alert_event_id").agg(F.min("first_day").alias("first_day")).where(F.col("first_day") <= F.lit(e)).checkpoint()
    )
    alerts, first = concerned.agg(F.count(F.lit(1)), F.min("first_day")).first()
    t = replace(t, documents=documents.read())
    if alerts:
        first = max(first, s)
        own = replace(t, alerts=t.alerts.join(concerned, F.col("id") == F.col("alert_event_id"), "left_semi"))
        fresh = score_chunk(own, store.read(end=first - dt.timedelta(days=1)), first, e)
        others = store.read(first, e).join(concerned, "alert_event_id", "left_anti")
        store.replace_days(fresh.select(*SCORE_COLUMNS).unionByName(others).checkpoint(), first, e)
    write_back_scores(replace(t, documents=t.documents.join(changed, "event_id", "left_semi")), documents, s, e)
    for done in {run, *open_runs}:
        runs.finish(done, CHANGES, s, e)
    log.info("rescored %d alerts from %s on", alerts, first)
    return alerts


# --------------------------------------------------------------- write-back


def last_scored_values(t: ScoringTables, start, end) -> DataFrame:
    """Decayed value of each kept indication for the last day its document was scored.

    Documents with p in (start - 365 days, end]; the last scored day is
    L = min(end, d0 + 364) with d0 the first midnight at or after p.
    Unconfigured alerts keep the default half-life.
    """
    s, e = times.as_date(start), times.as_date(end)
    inputs = t.inputs_for_days(s, e)
    d0 = sc.first_window_day(F.col("pub_date"))
    lo = times.to_ntz(s) - F.expr(f"INTERVAL {ev.WINDOW_DAYS} DAYS")
    hi = times.to_ntz(e)
    last = F.least(F.date_add(d0, ev.WINDOW_DAYS - 1), F.lit(e))
    return inputs.where((F.col("pub_date") > lo) & (F.col("pub_date") <= hi)).select(
        "event_id",
        "pos",
        "alert_event_id",
        ev.decay_value(
            F.col("base"), F.datediff(last, F.to_date("pub_date")), F.col("lag"),
            F.col("half_life"), F.col("wt"),
        ).alias("score"),
    )


def rescored_documents(t: ScoringTables, start, end) -> DataFrame:
    """Documents in the backfill window with kept indications carrying their new score.

    Null and id-less indication elements are dropped; rules stay unchanged so a
    rerun does not compound the decay.  Documents without kept indications keep
    an empty array.
    """
    s, e = times.as_date(start), times.as_date(end)
    values = last_scored_values(t, s, e)
    lo_text = (dt.datetime.combine(s, dt.time()) - dt.timedelta(days=ev.WINDOW_DAYS)).strftime("%Y-%m-%d %H:%M:%S")
    hi_text = dt.datetime.combine(e, dt.time()).strftime("%Y-%m-%d %H:%M:%S")
    pub = ev.parse_pub_date("pub_date")
    docs = t.documents.where(
        (F.col("pub_date") > lo_text) & (F.col("pub_date") <= hi_text) & pub.isNotNull()
        & (pub > times.to_ntz(lo_text)) & (pub <= times.to_ntz(hi_text))
    )
    exploded = docs.select("event_id", F.posexplode(F.expr(ev.KEPT_INDICATIONS)).alias("pos", "ind"))
    scored = exploded.join(values.select("event_id", "pos", "score"), ["event_id", "pos"], "left")
    renested = scored.groupBy("event_id").agg(
        F.sort_array(
            F.collect_list(F.struct("pos", F.col("ind").withField("score", F.col("score")).alias("ind")))
        ).alias("_items")
    )
    return docs.select("event_id", "pub_date").join(renested, "event_id", "left").select(
        "event_id",
        "pub_date",
        F.coalesce(
            F.transform("_items", lambda x: x.getField("ind")),
            F.array().cast(t.documents.schema["indications"].dataType),
        ).alias("indications"),
    )


def write_back_scores(t: ScoringTables, documents: DocumentStore, start, end) -> None:
    documents.upsert(rescored_documents(t, start, end))


def stored_indication_scores(documents: DataFrame, start, end) -> DataFrame:
    """The score that each stored indication got from a write-back over ``start..end``."""
    s, e = times.as_datetime(start), times.as_datetime(end)
    docs = documents_in_range(documents, s - dt.timedelta(days=ev.WINDOW_DAYS), e)
    return docs.select("event_id", F.posexplode("indications").alias("pos", "ind")).select(
        "event_id", "pos", F.col("ind.alertEventId").alias("alert_event_id"), "ind.score"
    )


def score_as_of(t: ScoringTables, at) -> DataFrame:
    """Score every configured alert for one as-of instant (may carry a time of day).

    History: stored rows with at - 365 days < day < midnight(at), plus this row.
    """
    when = times.as_datetime(at)
    inputs = t.inputs_for_days(when, when)
    sums = sc.sum_raw_scores(ev.decay_scores(inputs, when), when)
    today = sc.zero_fill_alerts(sums, t.alerts, when).select("alert_event_id", "day", "raw_score")
    lo = times.to_ntz(when) - F.expr(f"INTERVAL {ev.WINDOW_DAYS} DAYS")
    ids = t.alerts.select(F.col("id").alias("alert_event_id")).distinct()
    earlier = (
        t.stored_scores.where((F.col("day") > lo) & (F.col("day") < times.midnight(times.to_ntz(when))))
        .join(ids, "alert_event_id", "left_semi")
        .select("alert_event_id", "day", "raw_score")
    )
    th = sc.history_thresholds(earlier.unionByName(today))
    return today.join(th, "alert_event_id").select(
        "alert_event_id",
        "day",
        "raw_score",
        sc.normalized_score(F.col("raw_score"), F.col("s1"), F.col("s2"), F.col("smax")).alias("score"),
    )


def seeded_stores(spark: SparkSession, tables_dir: str, label: str) -> tuple[ScoreStore, DocumentStore]:
    """New stores under the shared folder that hold the stored daily scores and event documents."""
    t = ScoringTables.read(spark, tables_dir)
    work = new_work_dir(spark, label)
    store = ScoreStore(spark, f"{work}/scores")
    store.replace_days(t.stored_scores)
    documents = DocumentStore(spark, f"{work}/documents", buckets=buckets_for(t.documents.count()))
    documents.load(t.documents)
    return store, documents


def daily_scoring_job(spark: SparkSession, tables_dir: str, start=None, end=None, raw_only: bool = False) -> DataFrame:
    """Run daily scoring end to end into stores under the shared folder.

    The stores start as copies of the stored daily scores and documents; the range is
    scored in one chunk, its days are replaced and the decayed indication scores written
    back.  Returns the stored rows of the range.
    """
    s, e = score_range(ScoringTables.read(spark, tables_dir), start, end)
    store, documents = seeded_stores(spark, tables_dir, "daily-scoring")
    run_daily_scoring(spark, tables_dir, store, s, e, chunk_days=(e - s).days + 1, documents=documents, raw_only=raw_only)
    return store.read(s, e)


def run_daily_scoring_store(
    spark: SparkSession, tables_dir: str, start="2018-01-01", end="2019-12-31", chunk_days: int = 90
) -> DataFrame:
    """The whole score store after a chunked run over a range, stored history included."""
    store, documents = seeded_stores(spark, tables_dir, "scoring-store")
    run_daily_scoring(spark, tables_dir, store, start, end, chunk_days=chunk_days, documents=documents)
    return store.read()


def score_as_of_job(spark: SparkSession, tables_dir: str, at) -> DataFrame:
    """Score one as-of instant and store it, replacing the stored rows of that date.

    The score store starts as a copy of the stored daily scores; returns the
    stored rows of the instant afterwards.
    """
    t = ScoringTables.read(spark, tables_dir)
    when = times.as_datetime(at)
    store = ScoreStore(spark, f"{new_work_dir(spark, 'as-of-scoring')}/scores")
    store.replace_days(t.stored_scores)
    store.replace_days(score_as_of(t, when), when, when)
    return store.read(when, when)
