"""How many rows each scored day's window holds, without a row per document and day.

A document, indication or score row enters the window of one day and leaves it 365 days
later.  Adding +1 and -1 on these two days and summing over the calendar gives the count of
every day, so the work is one aggregation over the rows and one running sum over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscore.operators import evidence as ev
from trendscore.operators.scoring import first_window_day
from trendscore.sources.tables import broadcast_if_small

COUNTS = ["documents", "indications", "unconfigured", "alerts_with_evidence", "history_rows", "scores"]


def _moves(rows: DataFrame, first: Column, leave: Column, counts: dict[str, Column]) -> DataFrame:
    """The changes of the counts on the day rows enter and the day they leave."""
    changes = F.explode(F.array(
        F.struct(first.alias("day"), F.lit(1).alias("sign")), F.struct(leave.alias("day"), F.lit(-1).alias("sign"))
    ))
    moved = rows.select(changes.alias("move"), *[c.cast("long").alias(n) for n, c in counts.items()])
    return moved.groupBy("move.day").agg(*[F.sum(F.col(n) * F.col("move.sign")).alias(n) for n in counts])


def scored_day_counts(documents: DataFrame, alerts: DataFrame, stored: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day D of a scoring run over ``start..end``.

    ``documents`` and ``indications`` are those with D - 365 days < pub_date <= D, and
    ``unconfigured`` the indications among them whose alert is not in ``alerts``.
    ``alerts_with_evidence`` counts configured alerts with any of them.  ``history_rows``
    are the score rows of the same 365 days once D is stored: the run's own, and ``stored``
    ones of days before ``start``.  ``scores`` counts the rows that are scored for D.
    """
    ids = alerts.select(F.col("id").alias("alert")).distinct()
    n_alerts = ids.count()
    length, first_day = ev.WINDOW_DAYS, F.lit(start)
    published = (
        documents.select(ev.parse_pub_date("pub_date").alias("pub_date"), F.expr(ev.KEPT_INDICATIONS).alias("kept"))
        .where("pub_date is not null")
        .select(first_window_day(F.col("pub_date")).alias("enter"), F.col("kept.alertEventId").alias("alerts"))
        .where((F.date_add("enter", length) > first_day) & (F.col("enter") <= F.lit(end)))
    )
    entered, left = F.greatest("enter", first_day), F.date_add("enter", length)
    documents_moved = _moves(published, entered, left, {
        "documents": F.lit(1), "indications": F.greatest(F.size("alerts"), F.lit(0)),
    })
    # Equal alerts that enter on the same day are one row from here on.
    named = published.select("enter", F.explode("alerts").alias("alert")).groupBy("enter", "alert").agg(F.count(F.lit(1)).alias("n"))
    known = named.join(broadcast_if_small(ids.withColumn("configured", F.lit(True))), "alert", "left")
    unknown_moved = _moves(known.where("configured is null"), entered, left, {"unconfigured": F.col("n")})
    # An alert has evidence from one entry until the next, or until that evidence leaves.
    following = F.lead("enter").over(Window.partitionBy("alert").orderBy("enter"))
    spans = known.where("configured").withColumn("leave", F.least(F.date_add("enter", length), F.coalesce(following, F.date_add("enter", length))))
    alerts_moved = _moves(spans.where(F.col("leave") > first_day), entered, F.col("leave"), {"alerts_with_evidence": F.lit(1)})

    earlier = (
        stored.where(F.col("day") < first_day.cast("timestamp_ntz"))
        .select(first_window_day(F.col("day")).alias("enter"))
        .where(F.date_add("enter", length) > first_day)
    )
    history_moved = _moves(earlier, entered, left, {"history_rows": F.lit(1)})
    run_days = stored.sparkSession.range(1).select(F.explode(F.sequence(first_day, F.lit(end))).alias("enter"))
    own_moved = _moves(run_days, F.col("enter"), left, {"history_rows": F.lit(n_alerts)})
    scored_moved = _moves(run_days, F.col("enter"), F.date_add("enter", 1), {"scores": F.lit(n_alerts)})

    moved = documents_moved
    for more in (unknown_moved, alerts_moved, history_moved, own_moved, scored_moved):
        moved = moved.unionByName(more, allowMissingColumns=True)
    per_day = moved.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    # One row per calendar day is left, so one task can sum them up.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select("day", *[F.sum(c).over(so_far).alias(c) for c in COUNTS])
    return totals.where((F.col("day") >= first_day) & (F.col("day") <= F.lit(end))).withColumn("day", F.col("day").cast("timestamp_ntz"))
