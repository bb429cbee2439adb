"""Raw scores, trailing-year thresholds and the 0-100 normalisation.

Per as-of day an alert's raw score is the exact sum of its indications' rounded
decayed values.  Its 0-100 score compares that raw score with the alert's own
stored history in the trailing 365 days (today included): with the ``n``
history values sorted descending, ``smax`` is the first, ``s1`` the value at
rank ``max(1, round_half_up(0.2 n))`` and ``s2`` at ``max(1, round_half_up(0.05 n))``.

    0 <= raw <= s1   ->  raw / s1 * 60
    s1 < raw <= s2   ->  (raw - s1) / (s2 - s1) * 20 + 60
    otherwise        ->  (raw - s2) / (smax - s2) * 20 + 80

A division by zero scores 0; the result is capped at 100 and rounded half up.

Set-based plans replace the day-by-day loop: a backfill explodes each group of
identical indications over the days it is in the window, and the thresholds of
every day come from one range-framed window over the alert's history, with
repeated history rows folded into multiplicities first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscore.functions import times
from trendscore.operators.evidence import WINDOW_DAYS, decay_value
from trendscore.operators.topk import number_rows
from trendscore.sources.tables import broadcast_if_small

RAW_DECIMAL = "decimal(38,2)"
LOW_RANK_SHARE = (2, 5, 10)   # k1 = (2n + 5) / 10, i.e. 20 % rounded half up
HIGH_RANK_SHARE = (1, 10, 20)  # k2 = (n + 10) / 20, i.e. 5 % rounded half up
BAND_LOW, BAND_MID, BAND_CAP = 60, 80, 100


def _dec(c: Column) -> Column:
    return c.cast(RAW_DECIMAL)


def cents(two_decimals: Column) -> Column:
    """A value already rounded to two decimals as exact integer cents.

    Summing cents as longs is exact and far cheaper than wide decimals; the
    sum is turned back into the nearest double once, at the end.
    """
    return F.round(two_decimals * 100, 0).cast("long")


def from_cents(total: Column) -> Column:
    return total.cast("double") / 100.0


def sum_raw_scores(decayed: DataFrame, as_of) -> DataFrame:
    """Exact sum of two-decimal values per evidence alert (configured or not)."""
    return (
        decayed.where(F.col("alert_event_id").isNotNull())
        .groupBy("alert_event_id")
        .agg(F.sum(_dec(F.col("value"))).alias("raw"))
        .select(
            "alert_event_id",
            times.to_ntz(as_of).alias("day"),
            F.col("raw").cast("double").alias("raw_score"),
        )
    )


def zero_fill_alerts(sums: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """One row per configured alert; raw 0 without evidence; score placeholder 0."""
    ids = alerts.select(F.col("id").alias("alert_event_id")).distinct()
    zero = ids.select("alert_event_id", F.lit(0).cast(RAW_DECIMAL).alias("raw"))
    evidence = sums.join(ids, "alert_event_id", "left_semi").select(
        "alert_event_id", _dec(F.col("raw_score")).alias("raw")
    )
    return (
        zero.unionByName(evidence)
        .groupBy("alert_event_id")
        .agg(F.sum("raw").alias("raw"))
        .select(
            "alert_event_id",
            times.to_ntz(as_of).alias("day"),
            F.col("raw").cast("double").alias("raw_score"),
            F.lit(0).alias("score"),
        )
    )


def first_window_day(pub_date: Column) -> Column:
    """The first midnight at or after the publication instant."""
    d = F.to_date(pub_date)
    return F.when(pub_date == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))


def daily_raw_scores(inputs: DataFrame, alerts: DataFrame, start, end) -> DataFrame:
    """Raw score of every configured alert on every day of ``start..end``.

    ``inputs`` are the scoring inputs (see ``evidence.scoring_inputs``).  An
    indication published at ``p`` is in the window of as-of days ``d0 ..
    d0 + 364`` where ``d0`` is the first midnight at or after ``p``.  Identical
    indications (same alert, publication date, base, lag, half-life and weight)
    are counted first so the per-day explode runs once per distinct parameter
    set; the explode and the per-day sum are pipelined and aggregated map-side
    before the single shuffle on (alert, day).  Zero rows for every configured
    alert and day join that same aggregation, so zero-filling costs no join.
    """
    s, e = times.as_date(start), times.as_date(end)
    lo_d, hi_d = F.lit(s), F.lit(e)
    ids = alerts.select(F.col("id").alias("alert_event_id")).distinct()
    d0 = first_window_day(F.col("pub_date"))
    grouped = (
        inputs.join(broadcast_if_small(ids), "alert_event_id", "left_semi")
        .select(
            "alert_event_id",
            F.to_date("pub_date").alias("pub_day"),
            F.greatest(d0, lo_d).alias("first_day"),
            F.least(F.date_add(d0, WINDOW_DAYS - 1), hi_d).alias("last_day"),
            "base",
            "lag",
            "half_life",
            "wt",
        )
        .where(F.col("first_day") <= F.col("last_day"))
        .groupBy("alert_event_id", "pub_day", "first_day", "last_day", "base", "lag", "half_life", "wt")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_day = grouped.select(
        "alert_event_id",
        F.explode(F.sequence("first_day", "last_day")).alias("d"),
        "pub_day",
        "base",
        "lag",
        "half_life",
        "wt",
        "copies",
    ).select(
        "alert_event_id",
        "d",
        (
            cents(
                decay_value(
                    F.col("base"),
                    F.datediff("d", "pub_day"),
                    F.col("lag"),
                    F.col("half_life"),
                    F.col("wt"),
                )
            )
            * F.col("copies")
        ).alias("cents"),
    )
    zeros = ids.select(
        "alert_event_id",
        F.explode(F.sequence(lo_d, hi_d)).alias("d"),
        F.lit(0).cast("long").alias("cents"),
    )
    return (
        per_day.unionByName(zeros)
        .groupBy("alert_event_id", "d")
        .agg(F.sum("cents").alias("cents"))
        .select(
            "alert_event_id",
            F.col("d").cast("timestamp_ntz").alias("day"),
            from_cents(F.col("cents")).alias("raw_score"),
            F.lit(0).alias("score"),
        )
    )


# ------------------------------------------------------------------ history


def history_rows(scores: DataFrame, as_of) -> DataFrame:
    """Stored rows with as_of - 365 days < day <= as_of (pushed to the scan)."""
    t = times.to_ntz(as_of)
    lo = t - F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")
    return scores.where((F.col("day") > lo) & (F.col("day") <= t))


def rank_positions(n: Column) -> tuple[Column, Column]:
    """(k1, k2): the 20 % and 5 % ranks, rounded half up and at least 1."""
    a, b, c = LOW_RANK_SHARE
    k1 = F.greatest(F.lit(1), F.floor((n * a + b) / c)).cast("int")
    a, b, c = HIGH_RANK_SHARE
    k2 = F.greatest(F.lit(1), F.floor((n * a + b) / c)).cast("int")
    return k1, k2


def history_stats(history: DataFrame) -> DataFrame:
    agg = history.groupBy("alert_event_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("raw_score").alias("smax")
    )
    k1, k2 = rank_positions(F.col("n"))
    return agg.select("alert_event_id", "n", "smax", k1.alias("k1"), k2.alias("k2"))


def rank_history(history: DataFrame) -> DataFrame:
    """Each alert's history rows numbered by raw score descending, then day descending.

    Numbering is distributed (``number_rows``), so an alert holding most of the
    history does not end up in a single task.
    """
    rows = history.select("alert_event_id", "day", "raw_score")
    return number_rows(rows, ["alert_event_id"], [F.desc("raw_score"), F.desc("day")])


def history_thresholds(history: DataFrame) -> DataFrame:
    """s1, s2, smax per alert from one history, exactly, duplicates counted.

    Repeated values are folded to (value, copies) first, so an alert with many
    repeated rows costs one row per distinct value; a running sum of copies in
    descending order locates the rank positions.
    """
    folded = history.groupBy("alert_event_id", "raw_score").agg(
        F.count(F.lit(1)).alias("copies")
    )
    by_alert = Window.partitionBy("alert_event_id")
    running = by_alert.orderBy(F.desc("raw_score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = folded.select(
        "alert_event_id",
        "raw_score",
        "copies",
        F.sum("copies").over(running).alias("upto"),
        F.sum("copies").over(by_alert).alias("n"),
    )
    k1, k2 = rank_positions(F.col("n"))

    def value_at(k: Column) -> Column:
        hit = (F.col("upto") - F.col("copies") < k) & (F.col("upto") >= k)
        return F.max(F.when(hit, F.col("raw_score")))

    return ranked.groupBy("alert_event_id").agg(
        F.first("n").alias("n"),
        value_at(k1).alias("s1"),
        value_at(k2).alias("s2"),
        F.max("raw_score").alias("smax"),
    )


def _value_at_rank(sorted_desc: Column, k: Column) -> Column:
    """Value at 1-based rank k of a descending array of (raw_score, copies)."""
    init = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(None).cast("double").alias("v"))

    def step(acc: Column, x: Column) -> Column:
        upto = acc.getField("upto") + x.getField("copies")
        found = acc.getField("v").isNull() & (upto >= k)
        return F.struct(
            upto.alias("upto"),
            F.when(found, x.getField("raw_score")).otherwise(acc.getField("v")).alias("v"),
        )

    return F.aggregate(sorted_desc, init, step, lambda acc: acc.getField("v"))


def trailing_thresholds(history: DataFrame, keep: Column | None = None) -> DataFrame:
    """For every history row, n, s1, s2, smax over its alert's trailing 365 days.

    ``history`` has alert_event_id, day, raw_score and optional extra columns
    that are constant per (alert, day, raw_score).  Rows are folded into
    multiplicities, a range-framed window over the day in seconds collects
    the (value, copies) pairs of ``(day - 365 days, day]`` and the ranks are
    read from the sorted pairs.  The window partition of one alert holds at
    most one row per stored day and value, so its size is bounded by the
    calendar, not by the data volume.  ``keep`` filters the rows returned
    (after the window) and the folded copies are expanded back.
    """
    extra = [c for c in history.columns if c not in ("alert_event_id", "day", "raw_score")]
    folded = history.groupBy("alert_event_id", "day", "raw_score", *extra).agg(
        F.count(F.lit(1)).alias("copies")
    )
    secs = times.epoch_seconds(F.col("day"))
    frame = (
        Window.partitionBy("alert_event_id")
        .orderBy(secs)
        .rangeBetween(-WINDOW_DAYS * 86400 + 1, 0)
    )
    collected = folded.select(
        "*",
        F.collect_list("raw_score").over(frame).alias("_values"),
        F.collect_list("copies").over(frame).alias("_copies"),
    )
    framed = collected.select(
        "*",
        F.aggregate("_copies", F.lit(0).cast("long"), lambda acc, c: acc + c).alias("n"),
        F.array_max("_values").alias("smax"),
        F.array_max("_copies").alias("_most"),
    )
    if keep is not None:
        framed = framed.where(keep)
    k1, k2 = rank_positions(F.col("n"))
    # Frames without repeated rows (the usual case) sort a primitive double
    # array; only frames holding repeated rows sort the (value, copies) pairs.
    plain = F.col("_most") == 1
    sorted_ = framed.select(
        "*",
        F.when(plain, F.sort_array("_values", asc=False)).alias("_sv"),
        F.when(
            ~plain,
            F.sort_array(F.arrays_zip(F.col("_values").alias("raw_score"), F.col("_copies").alias("copies")), asc=False),
        ).alias("_sp"),
    )

    def at_rank(k: Column) -> Column:
        return F.when(plain, F.element_at("_sv", k)).otherwise(_value_at_rank(F.col("_sp"), k))

    out = sorted_.select(
        "alert_event_id",
        "day",
        "raw_score",
        *extra,
        "copies",
        F.col("n").cast("long").alias("n"),
        at_rank(k1).alias("s1"),
        at_rank(k2).alias("s2"),
        "smax",
    )
    return out.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop(
        "_copy", "copies"
    )


def normalized_score(raw: Column, s1: Column, s2: Column, smax: Column) -> Column:
    """The 0-100 score (no lower cap) as an int; a division by zero gives 0."""
    low = F.try_divide(raw, s1) * BAND_LOW
    mid = F.try_divide(raw - s1, s2 - s1) * (BAND_MID - BAND_LOW) + BAND_LOW
    high = F.try_divide(raw - s2, smax - s2) * (BAND_CAP - BAND_MID) + BAND_MID
    value = (
        F.when((raw >= 0) & (raw <= s1), low)
        .when((raw > s1) & (raw <= s2), mid)
        .otherwise(high)
    )
    return F.round(F.least(F.coalesce(value, F.lit(0.0)), F.lit(float(BAND_CAP))), 0).cast("int")


def rolling_thresholds(scores: DataFrame) -> DataFrame:
    return trailing_thresholds(scores.select("alert_event_id", "day", "raw_score")).select(
        "alert_event_id", "day", "n", "s1", "s2", "smax"
    )


def normalize_scores(scores: DataFrame) -> DataFrame:
    t = trailing_thresholds(scores.select("alert_event_id", "day", "raw_score"))
    return t.select(
        "alert_event_id",
        "day",
        "raw_score",
        normalized_score(F.col("raw_score"), F.col("s1"), F.col("s2"), F.col("smax")).alias("score"),
    )


def score_days(raw: DataFrame, stored: DataFrame, alerts: DataFrame, start) -> DataFrame:
    """0-100 scores for computed raw rows, day by day semantics in one plan.

    ``raw`` holds this run's rows (one per configured alert and day from
    ``start``); the history of day D is this run's rows up to D plus the
    stored rows of the 365 days before ``start``.  Stored rows of days this
    run recomputes are ignored, as they are about to be replaced.
    """
    t0 = times.to_ntz(start)
    ids = alerts.select(F.col("id").alias("alert_event_id")).distinct()
    earlier = (
        stored.where(
            (F.col("day") > t0 - F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")) & (F.col("day") < t0)
        )
        .join(ids, "alert_event_id", "left_semi")
        .select("alert_event_id", "day", "raw_score", F.lit(False).alias("is_new"))
    )
    current = raw.select("alert_event_id", "day", "raw_score", F.lit(True).alias("is_new"))
    th = trailing_thresholds(earlier.unionByName(current), keep=F.col("is_new"))
    return th.select(
        "alert_event_id",
        "day",
        "raw_score",
        normalized_score(F.col("raw_score"), F.col("s1"), F.col("s2"), F.col("smax")).alias("score"),
    )
