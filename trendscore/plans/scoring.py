"""Alert scoring jobs over a tables folder.

Each job reads the stored tables it needs from ``tables_dir`` and returns a
DataFrame; nothing is collected.  Ranges default to continuing the stored
score history: from the day after the last stored day to the last day any
document was published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscore.functions import times
from trendscore.operators import evidence as ev
from trendscore.operators import scoring as sc
from trendscore.sources import documents as docscan
from trendscore.sources import tables as tb


@dataclass(frozen=True)
class ScoringTables:
    documents: DataFrame
    alerts: DataFrame
    indication_rules: DataFrame
    element_rules: DataFrame
    stored_scores: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "ScoringTables":
        def r(name: str) -> DataFrame:
            return tb.read_table(spark, tables_dir, name)

        return cls(
            r(tb.EVENT_DOCUMENTS),
            r(tb.ALERT_EVENTS),
            r(tb.INDICATION_RULES),
            r(tb.ELEMENT_RULES),
            r(tb.ALERT_DAILY_SCORES),
        )

    def inputs(self, lo=None, hi=None) -> DataFrame:
        """Scoring inputs of documents published in (lo, hi] (all documents without bounds).

        The bounds reach the Parquet scan as a range on the stored
        publication text, so a short run reads only the documents it needs.
        """
        docs = self.documents
        if lo is not None and hi is not None:
            docs = docscan.documents_in_range(docs, lo, hi)
        return ev.scoring_inputs(docs, self.alerts, self.indication_rules, self.element_rules)

    def inputs_for_days(self, start, end) -> DataFrame:
        """Inputs of every document in the window of some as-of instant in start..end."""
        s, e = times.as_datetime(start), times.as_datetime(end)
        return self.inputs(s - dt.timedelta(days=ev.WINDOW_DAYS), e)


def default_range(t: ScoringTables) -> tuple[dt.date, dt.date]:
    """Day after the last stored score .. last publication day (two small aggregates)."""
    last_stored = t.stored_scores.agg(F.max(F.to_date("day")).alias("d")).first()["d"]
    last_pub = t.documents.agg(
        F.max(F.to_date(ev.parse_pub_date("pub_date"))).alias("d")
    ).first()["d"]
    end = last_pub or dt.date.today()
    start = last_stored + dt.timedelta(days=1) if last_stored else end
    if start > end:
        start = end
    return start, end


def score_range(t: ScoringTables, start, end) -> tuple[dt.date, dt.date]:
    """The scoring range, defaulting to continuing the stored history; start must not follow end."""
    if start is None or end is None:
        s, e = default_range(t)
        start = start if start is not None else s
        end = end if end is not None else e
    s, e = times.as_date(start), times.as_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def raw_scores(t: ScoringTables, start, end) -> DataFrame:
    """Raw scores of every configured alert for every day of start..end."""
    return sc.daily_raw_scores(t.inputs_for_days(start, end), t.alerts, start, end)


def scores(t: ScoringTables, start, end) -> DataFrame:
    """Raw and 0-100 scores for every configured alert and day of start..end."""
    raw = raw_scores(t, start, end)
    return sc.score_days(raw, t.stored_scores, t.alerts, start)


# ----------------------------------------------------------- (spark, dir) jobs


def backfill_raw_scores(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Raw score of every configured alert on every day of the range (score 0)."""
    t = ScoringTables.read(spark, tables_dir)
    s, e = score_range(t, start, end)
    return raw_scores(t, s, e)


def daily_alert_scores(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """0-100 score of every configured alert on every day of the range."""
    t = ScoringTables.read(spark, tables_dir)
    s, e = score_range(t, start, end)
    return scores(t, s, e)


def backfill_raw_scores_job(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """The backfill with its writes: stored days replaced, documents rescored."""
    from trendscore.plans.score_store import daily_scoring_job

    return daily_scoring_job(spark, tables_dir, start, end, raw_only=True)


def daily_alert_scores_job(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """The daily scoring with its writes: stored days replaced, documents rescored."""
    from trendscore.plans.score_store import daily_scoring_job

    return daily_scoring_job(spark, tables_dir, start, end)


def document_range_scan(spark, tables_dir, lo="2018-12-31 00:00:00", hi="2019-03-15 00:00:00"):
    """Documents published in (lo, hi] with their parsed date and indication count."""
    return docscan.document_range_scan(tb.read_table(spark, tables_dir, tb.EVENT_DOCUMENTS), lo, hi)


def document_table_scan(spark, tables_dir):
    """Every document with its text date, element counts and the alerts it names."""
    return docscan.document_table_scan(tb.read_table(spark, tables_dir, tb.EVENT_DOCUMENTS))


def normalize_documents(spark, tables_dir):
    """One typed row per kept rule of every kept indication, missing numbers as 0."""
    return ev.normalize_documents(tb.read_table(spark, tables_dir, tb.EVENT_DOCUMENTS))


def flatten_indications(spark, tables_dir):
    """One row per kept indication with its alert, score rule and publication time."""
    return ev.flatten_indications(tb.read_table(spark, tables_dir, tb.EVENT_DOCUMENTS))


def indication_base_scores(spark, tables_dir):
    """Each kept indication's base score: its highest rule score, at least 0."""
    return ev.indication_base_scores(tb.read_table(spark, tables_dir, tb.EVENT_DOCUMENTS))


def join_half_life(spark, tables_dir):
    """Each kept indication with its alert's half-life in days (1 when unknown or not positive)."""
    t = ScoringTables.read(spark, tables_dir)
    ind = ev.flatten_indications(t.documents).select("event_id", "pos", "alert_event_id")
    return ev.join_half_life(ind, t.alerts).select("event_id", "pos", "alert_event_id", "half_life")


def join_effect_delay(spark, tables_dir):
    """Each kept indication with its score rule's effect delay in days (0 when unknown)."""
    t = ScoringTables.read(spark, tables_dir)
    ind = ev.flatten_indications(t.documents).select("event_id", "pos", "score_rule_id")
    return ev.join_effect_delay(ind, t.indication_rules).select("event_id", "pos", "score_rule_id", "lag")


def seasonal_weights(spark, tables_dir):
    """Weight of each alert's first matching time rule for each of the 366 month-days."""
    return ev.seasonal_weights(tb.read_table(spark, tables_dir, tb.ELEMENT_RULES))


def expand_season_ranges(spark, tables_dir):
    """One row per month-day range of every time rule."""
    return ev.expand_season_ranges(tb.read_table(spark, tables_dir, tb.ELEMENT_RULES)).select(
        "rule_seq", "alert_event_id", "range_pos", "range_start", "range_end"
    )


def event_age_days(spark, tables_dir, as_of="2019-01-01"):
    """Whole calendar days between each dated document and the as-of day."""
    return ev.event_age_days(tb.read_table(spark, tables_dir, tb.EVENT_DOCUMENTS), as_of)


def decay_scores(spark, tables_dir, as_of="2019-03-15"):
    """Decayed, seasonally weighted value of each indication in the window of one day."""
    t = ScoringTables.read(spark, tables_dir)
    return ev.decay_scores(t.inputs_for_days(as_of, as_of), as_of)


def sum_raw_scores(spark, tables_dir, as_of="2019-03-15"):
    """Exact sum of decayed values per evidence alert for one day."""
    t = ScoringTables.read(spark, tables_dir)
    return sc.sum_raw_scores(ev.decay_scores(t.inputs_for_days(as_of, as_of), as_of), as_of)


def zero_fill_alerts(spark, tables_dir, as_of="2019-03-15"):
    """One raw-score row per configured alert for one day, 0 without evidence."""
    t = ScoringTables.read(spark, tables_dir)
    sums = sc.sum_raw_scores(ev.decay_scores(t.inputs_for_days(as_of, as_of), as_of), as_of)
    return sc.zero_fill_alerts(sums, t.alerts, as_of)


def load_alerts(spark, tables_dir):
    """Alert ids with their half-life days."""
    return ev.load_alerts(tb.read_table(spark, tables_dir, tb.ALERT_EVENTS))


def load_indication_rules(spark, tables_dir):
    """Indication rule ids with their effect delay days."""
    return ev.load_indication_rules(tb.read_table(spark, tables_dir, tb.INDICATION_RULES))


def load_time_rules(spark, tables_dir):
    """Each alert's time rules in rule order."""
    return ev.load_time_rules(tb.read_table(spark, tables_dir, tb.ELEMENT_RULES))


def score_history_scan(spark, tables_dir, as_of="2017-06-30"):
    """Stored daily scores of the 365 days ending on a day."""
    return sc.history_rows(tb.read_table(spark, tables_dir, tb.ALERT_DAILY_SCORES), as_of)


def history_stats(spark, tables_dir, as_of="2017-12-31"):
    """Per alert: history rows, largest raw score and the two threshold ranks for one day."""
    return sc.history_stats(sc.history_rows(tb.read_table(spark, tables_dir, tb.ALERT_DAILY_SCORES), as_of))


def rank_history(spark, tables_dir, as_of="2017-12-31"):
    """Each alert's history rows of one day's window numbered by raw score, descending."""
    return sc.rank_history(sc.history_rows(tb.read_table(spark, tables_dir, tb.ALERT_DAILY_SCORES), as_of))


def history_thresholds(spark, tables_dir, as_of="2017-12-31"):
    """Per alert: the 20 % and 5 % rank thresholds and the maximum for one day."""
    return sc.history_thresholds(
        sc.history_rows(tb.read_table(spark, tables_dir, tb.ALERT_DAILY_SCORES), as_of)
    )


def rolling_thresholds(spark, tables_dir):
    """Thresholds of every stored alert-day over its own trailing year."""
    return sc.rolling_thresholds(tb.read_table(spark, tables_dir, tb.ALERT_DAILY_SCORES))


def normalize_scores(spark, tables_dir):
    """Every stored raw score mapped onto 0-100 against its own trailing year."""
    return sc.normalize_scores(tb.read_table(spark, tables_dir, tb.ALERT_DAILY_SCORES))


def wide_column_scan(spark, tables_dir, start_key="04", end_key="0a", families=("cf", "info"), columns=("info:lang",)):
    """Event rows with start <= row_key < end, cells projected to families and columns."""
    return docscan.wide_column_scan(tb.read_table(spark, tables_dir, tb.EVENT_ROWS), start_key, end_key, list(families), list(columns))


def load_event_store(spark, tables_dir):
    """All event rows as a typed table, with the cells that have no column of their own in a map."""
    return docscan.event_table(tb.read_table(spark, tables_dir, tb.EVENT_ROWS))
