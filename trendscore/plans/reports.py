"""Reports over the scoring results and the store-maintaining jobs' entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendscore.functions import times
from trendscore.operators import evidence as ev
from trendscore.operators import scoring as sc
from trendscore.operators.day_counts import scored_day_counts
from trendscore.operators.topk import top_k_per_group
from trendscore.plans import score_store as ss
from trendscore.plans.scoring import ScoringTables, score_range, scores
from trendscore.sources.tables import broadcast_if_small

TOP_DOCUMENTS = 10
TOP_ALERTS = 10
# Score bands of the daily report, in order: label, lowest and highest score.
SCORE_BANDS = [("<=0", None, 0), ("1-60", 1, 60), ("61-80", 61, 80), ("81-100", 81, 100)]


def alert_evidence_breakdown(spark: SparkSession, tables_dir: str, as_of="2019-03-15") -> DataFrame:
    """Each configured alert's ten largest contributing documents on one day, with their share."""
    t = ScoringTables.read(spark, tables_dir)
    ids = broadcast_if_small(t.alerts.select(F.col("id").alias("alert_event_id")).distinct())
    decayed = ev.decay_scores(t.inputs_for_days(as_of, as_of), as_of).join(ids, "alert_event_id", "left_semi")
    per_doc = decayed.groupBy("alert_event_id", "event_id").agg(
        F.sum(F.col("value").cast(sc.RAW_DECIMAL)).alias("contribution")
    )
    totals = per_doc.groupBy("alert_event_id").agg(F.sum("contribution").alias("raw"))
    top = top_k_per_group(
        per_doc,
        ["alert_event_id"],
        [F.desc("contribution"), F.asc(F.col("event_id").cast("binary"))],
        TOP_DOCUMENTS,
        salt=F.col("event_id"),
    )
    return top.join(totals, "alert_event_id").select(
        "alert_event_id",
        F.col("rank").cast("int").alias("rank"),
        "event_id",
        F.col("contribution").cast("double").alias("contribution"),
        F.col("raw").cast("double").alias("raw_score"),
        F.when(
            F.col("raw") != 0, F.col("contribution").cast("double") / F.col("raw").cast("double")
        ).alias("share"),
    )


def alert_score_leaderboard(spark, tables_dir, start="2019-03-01", end="2019-03-31") -> DataFrame:
    """Per scored day, the ten alerts with the highest 0-100 score."""
    t = ScoringTables.read(spark, tables_dir)
    s, e = score_range(t, start, end)
    daily = scores(t, s, e)
    top = top_k_per_group(
        daily,
        ["day"],
        [F.desc("score"), F.desc("raw_score"), F.asc(F.col("alert_event_id").cast("binary"))],
        TOP_ALERTS,
        salt=F.col("alert_event_id"),
    )
    return top.select("day", F.col("rank").cast("int").alias("rank"), "alert_event_id", "score", "raw_score")


def score_band_counts(spark, tables_dir, start="2019-01-01", end="2019-06-30") -> DataFrame:
    """Per day, scored alerts and their raw total in each score band (all bands listed)."""
    t = ScoringTables.read(spark, tables_dir)
    s, e = score_range(t, start, end)
    daily = scores(t, s, e)
    band = None
    for label, lo, hi in SCORE_BANDS:
        cond = F.col("score") <= hi if lo is None else F.col("score").between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    counted = daily.select(
        "day", band.alias("band"), F.lit(1).alias("n"), F.col("raw_score").cast(sc.RAW_DECIMAL).alias("raw")
    ).where(F.col("band").isNotNull())
    labels = F.array(*[F.lit(b[0]) for b in SCORE_BANDS])
    zeros = spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e))).alias("d"), F.explode(labels).alias("band")
    ).select(
        F.col("d").cast("timestamp_ntz").alias("day"), "band", F.lit(0).alias("n"),
        F.lit(0).cast(sc.RAW_DECIMAL).alias("raw"),
    )
    return (
        counted.unionByName(zeros)
        .groupBy("day", "band")
        .agg(F.sum("n").cast("long").alias("rows"), F.sum("raw").cast("double").alias("raw_total"))
    )


def orphan_indications(spark, tables_dir) -> DataFrame:
    """Indications whose alert is not configured or whose score rule is unknown."""
    t = ScoringTables.read(spark, tables_dir)
    flat = ev.flatten_indications(t.documents).select("event_id", "alert_event_id", "score_rule_id")
    alerts = broadcast_if_small(t.alerts.select(F.col("id").alias("_a")).distinct())
    rules = broadcast_if_small(t.indication_rules.select(F.col("id").alias("_r")).distinct())
    tagged = flat.join(alerts, flat["alert_event_id"] == alerts["_a"], "left").join(
        rules, flat["score_rule_id"] == rules["_r"], "left"
    )
    problems = F.array(
        F.when(F.col("_a").isNull(), F.struct(F.lit("unknown_alert").alias("problem"), F.col("alert_event_id").alias("key"))),
        F.when(F.col("_r").isNull(), F.struct(F.lit("unknown_rule").alias("problem"), F.col("score_rule_id").alias("key"))),
    )
    exploded = tagged.select("event_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
    per_doc = exploded.groupBy("p.problem", "p.key", "event_id").agg(F.count(F.lit(1)).alias("c"))
    return per_doc.groupBy("problem", "key").agg(
        F.sum("c").cast("long").alias("indications"), F.count(F.lit(1)).alias("documents")
    )


def approx_history_thresholds(spark, tables_dir, as_of="2017-12-31") -> DataFrame:
    """Thresholds of each alert's trailing-year history.

    The rank positions are located exactly from (value, copies) pairs, which
    is within any rank-error bound; a history is at most a year of daily rows
    per alert, so exactness costs no more than a sketch would.
    """
    t = ScoringTables.read(spark, tables_dir)
    return sc.history_thresholds(sc.history_rows(t.stored_scores, as_of))


def write_back_document_scores(spark, tables_dir, start=None, end=None) -> DataFrame:
    """Write decayed indication scores back into the documents of a backfill and read them.

    One row per stored indication of the documents in the backfill's window, with its score
    for the last day on which its document was scored.
    """
    t = ScoringTables.read(spark, tables_dir)
    s, e = score_range(t, start, end)
    _, documents = ss.seeded_stores(spark, tables_dir, "document-scores")
    ss.write_back_scores(t, documents, s, e)
    return ss.stored_indication_scores(documents.read(), s, e)


def score_as_of_time(spark, tables_dir, at="2018-06-15 12:00:00") -> DataFrame:
    """Every configured alert scored for one as-of instant, stored over that date."""
    return ss.score_as_of_job(spark, tables_dir, at)


def rerun_score_days(spark, tables_dir, start="2017-12-01", end="2019-12-31") -> DataFrame:
    """Score a range overlapping stored days twice into a copy of the stored scores.

    Returns the whole store afterwards: recomputed days hold exactly this
    run's rows, other days are untouched, and the second run changes nothing.
    """
    store, _ = ss.seeded_stores(spark, tables_dir, "rerun")
    days = (times.as_date(end) - times.as_date(start)).days + 1
    for _ in range(2):
        ss.run_daily_scoring(spark, tables_dir, store, start, end, chunk_days=days)
    return store.read()


def score_changes(scores: DataFrame) -> DataFrame:
    """Each alert's score on each scored day and its change since the scored day before.

    Rows without a score are no scored days; of several rows for a day the highest counts.
    An alert's first scored day has no previous one.
    """
    days = scores.where("score is not null").groupBy("alert_event_id", "day").agg(F.max("score").alias("score"))
    earlier = Window.partitionBy("alert_event_id").orderBy("day")
    return days.select(
        "*", F.lag("day").over(earlier).alias("previous_day"), F.lag("score").over(earlier).alias("previous_score")
    ).withColumn("change", F.col("score") - F.col("previous_score"))


def alert_score_changes(spark, tables_dir, start="2018-01-01", end="2019-12-31") -> DataFrame:
    """How much each alert's score rose or fell since its last scored day, over the whole score
    store after daily scoring, to find alerts that jump."""
    return score_changes(ss.run_daily_scoring_store(spark, tables_dir, start, end))


def scoring_stage_counts(spark, tables_dir, start="2018-01-01", end="2019-12-31") -> DataFrame:
    """Per scored day, how many documents, indications, history rows and scores a run handles."""
    t = ScoringTables.read(spark, tables_dir)
    return scored_day_counts(t.documents, t.alerts, t.stored_scores, times.as_date(start), times.as_date(end))
