"""Event evidence: typing nested documents and decaying indication scores.

An event document carries ``indications`` (evidence for one alert), each with
``rules`` (already scored matches).  Scoring needs, per kept indication, a base
score, the alert's half-life, the score rule's effect delay and a seasonal
weight for the publication month-day; the decayed value for an as-of day is

    round_half_up(base * 0.5 ** (|age - lag| / half_life) * weight, 2)

where ``age`` is the whole-day distance between the publication date and the
as-of day.  The value rises until ``age == lag`` and then falls.

Null and id-less indication or rule elements are dropped; positions count the
kept elements.  All lookups are left joins against small dimension tables,
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscore.functions import json as js
from trendscore.functions import times
from trendscore.sources.tables import broadcast_if_small

TIME_ELEMENT = "Time"
# The look-back of the scoring window, in days.
WINDOW_DAYS = 365
# Default half-life when an alert is unknown or its setting is not positive.
DEFAULT_HALF_LIFE = 1

KEPT_INDICATIONS = "filter(indications, x -> x IS NOT NULL AND x.id IS NOT NULL)"


def _kept_rules(ind: Column) -> Column:
    return F.filter(ind.getField("rules"), lambda r: r.isNotNull() & r.getField("id").isNotNull())


def month_days() -> Column:
    """All 366 calendar month-days 'MM-dd' (01-01 .. 12-31, with 02-29), as an array."""
    return F.expr(
        "transform(sequence(DATE'2000-01-01', DATE'2000-12-31'), d -> date_format(d, 'MM-dd'))"
    )


def parse_pub_date(text: Column | str) -> Column:
    """Stored publication text ``yyyy-MM-dd HH:mm:ss`` as a timestamp, null when unusable."""
    return times.strict_timestamp(text)


# Indication fields the scoring reads.  Selecting them as field arrays (rather
# than passing whole structs to higher-order functions) lets Parquet skip the
# names, descriptions and stored scores of every indication.
INDICATION_FIELDS = ["id", "alertEventId", "scoreRuleId", "rules"]


def kept_indications(docs: DataFrame) -> DataFrame:
    """One row per kept indication: event_id, pos, pub_text, ind (id, alert, rule, rules)."""
    zipped = F.arrays_zip(*[F.col(f"indications.{f}").alias(f) for f in INDICATION_FIELDS])
    kept = F.filter(zipped, lambda x: x.getField("id").isNotNull())
    return docs.select(
        "event_id",
        F.col("pub_date").alias("pub_text"),
        F.posexplode(kept).alias("pos", "ind"),
    )


def flatten_indications(docs: DataFrame) -> DataFrame:
    """event_id, pos, pub_date, alert_event_id, score_rule_id per kept indication."""
    return kept_indications(docs).select(
        "event_id",
        F.col("pos").cast("int").alias("pos"),
        parse_pub_date("pub_text").alias("pub_date"),
        F.col("ind.alertEventId").alias("alert_event_id"),
        F.col("ind.scoreRuleId").alias("score_rule_id"),
    )


def normalize_documents(docs: DataFrame) -> DataFrame:
    """One typed row per kept rule of every kept indication, nulls defaulted."""
    rules = kept_indications(docs).select(
        "event_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("ind.alertEventId").alias("alert_event_id"),
        F.col("ind.scoreRuleId").alias("score_rule_id"),
        F.posexplode(_kept_rules(F.col("ind"))).alias("rule_pos", "rule"),
    )
    return rules.select(
        "event_id",
        "pos",
        F.col("rule_pos").cast("int").alias("rule_pos"),
        "alert_event_id",
        "score_rule_id",
        F.col("rule.id").alias("rule_id"),
        F.coalesce(F.col("rule.baseScore"), F.lit(0).cast("bigint")).alias("base_score"),
        F.coalesce(F.col("rule.effectDelayDays"), F.lit(0).cast("bigint")).alias(
            "effect_delay_days"
        ),
        F.coalesce(F.col("rule.score").cast("double"), F.lit(0.0)).alias("rule_score"),
    )


def base_score(ind: Column) -> Column:
    """max(0, highest kept rule score); the indication's stored score is ignored."""
    scores = F.transform(
        _kept_rules(ind), lambda r: F.coalesce(r.getField("score").cast("double"), F.lit(0.0))
    )
    return F.greatest(F.lit(0.0), F.coalesce(F.array_max(scores), F.lit(0.0)))


def indication_base_scores(docs: DataFrame) -> DataFrame:
    return kept_indications(docs).select(
        "event_id", F.col("pos").cast("int").alias("pos"), base_score(F.col("ind")).alias("base")
    )


def indications(docs: DataFrame) -> DataFrame:
    """Kept indications with what scoring needs, nested data reduced to scalars."""
    return kept_indications(docs).select(
        "event_id",
        F.col("pos").cast("int").alias("pos"),
        parse_pub_date("pub_text").alias("pub_date"),
        F.col("ind.alertEventId").alias("alert_event_id"),
        F.col("ind.scoreRuleId").alias("score_rule_id"),
        base_score(F.col("ind")).alias("base"),
    )


# ---------------------------------------------------------------- dimensions


def load_alerts(alert_events: DataFrame) -> DataFrame:
    """id and half-life days (null read as 0, not clamped)."""
    return alert_events.select(
        "id", F.coalesce(F.col("damping_days"), F.lit(0).cast("bigint")).alias("damping_days")
    )


def load_indication_rules(indication_rules: DataFrame) -> DataFrame:
    """id and effect delay days (null read as 0)."""
    return indication_rules.select(
        "id",
        F.coalesce(F.col("effect_delay_days"), F.lit(0).cast("bigint")).alias("effect_delay_days"),
    )


def time_rules(element_rules: DataFrame) -> DataFrame:
    """Element rules of type exactly 'Time', nulls in score and weight read as 0."""
    return element_rules.where(F.col("element_type") == TIME_ELEMENT).select(
        "rule_seq",
        "alert_event_id",
        "element_rule",
        F.coalesce(F.col("base_score"), F.lit(0).cast("bigint")).alias("base_score"),
        F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"),
    )


def load_time_rules(element_rules: DataFrame) -> DataFrame:
    """Per alert, its time rules ordered by rule_seq."""
    rule = F.struct("rule_seq", "element_rule", "base_score", "weight")
    return (
        time_rules(element_rules)
        .groupBy("alert_event_id")
        .agg(F.sort_array(F.collect_list(rule)).alias("rules"))
    )


def expand_season_ranges(element_rules: DataFrame) -> DataFrame:
    """One row per [start, end] month-day pair of each time rule; bad JSON fails the job."""
    whole = js.parse("element_rule")
    texts = F.transform(F.try_variant_get(whole, "$", "array<array<variant>>"), lambda p: F.transform(p, F.schema_of_variant))
    parsed = F.try_variant_get(whole, "$", "array<array<string>>")
    bad_pair = F.exists(texts, lambda types: types.isNull() | (types != F.array(F.lit("STRING"), F.lit("STRING"))))
    checked = F.when(
        F.coalesce(texts.isNull() | bad_pair, F.lit(True)),
        F.raise_error(F.concat(F.lit("malformed time rule ranges: "), F.col("element_rule"))),
    ).otherwise(parsed)
    rules = time_rules(element_rules).select(
        "rule_seq", "alert_event_id", "base_score", "weight", F.posexplode(checked).alias("range_pos", "pair")
    )
    return rules.select(
        "rule_seq",
        "alert_event_id",
        F.col("range_pos").cast("int").alias("range_pos"),
        F.col("pair")[0].alias("range_start"),
        F.col("pair")[1].alias("range_end"),
        "base_score",
        "weight",
    )


def seasonal_weights(element_rules: DataFrame) -> DataFrame:
    """(alert, month_day) -> weight of the first matching time rule, 0 without a match.

    A range [a, b] matches month-days a <= md <= b compared as text, so a range
    crossing New Year matches nothing.  The 366 month-days are generated per
    range with a filter over a constant array, so no join is needed to find the
    matches; the first rule wins through ``min_by`` on rule_seq.
    """
    ranges = expand_season_ranges(element_rules)
    hits = ranges.select(
        "alert_event_id",
        "rule_seq",
        (F.col("base_score") * F.col("weight")).alias("wt"),
        F.explode(
            F.filter(
                month_days(),
                lambda md: (md >= F.col("range_start")) & (md <= F.col("range_end")),
            )
        ).alias("month_day"),
    )
    first = hits.groupBy("alert_event_id", "month_day").agg(
        F.min_by("wt", "rule_seq").alias("wt")
    )
    spine = (
        time_rules(element_rules)
        .select("alert_event_id")
        .distinct()
        .select("alert_event_id", F.explode(month_days()).alias("month_day"))
    )
    return spine.join(first, ["alert_event_id", "month_day"], "left").select(
        "alert_event_id", "month_day", F.coalesce(F.col("wt"), F.lit(0.0)).alias("wt")
    )


# -------------------------------------------------------------------- joins


def join_half_life(ind: DataFrame, alerts: DataFrame) -> DataFrame:
    """Adds half_life: the alert's damping days, 1 when unknown or not positive."""
    dim = broadcast_if_small(
        load_alerts(alerts).select(
            F.col("id").alias("_alert_id"), F.col("damping_days").alias("_damping")
        )
    )
    joined = ind.join(dim, ind["alert_event_id"] == dim["_alert_id"], "left")
    half_life = F.when(F.col("_damping") > 0, F.col("_damping")).otherwise(
        F.lit(DEFAULT_HALF_LIFE).cast("bigint")
    )
    return joined.withColumn("half_life", half_life).drop("_alert_id", "_damping")


def join_effect_delay(ind: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds lag: the score rule's effect delay days, 0 when unknown."""
    dim = broadcast_if_small(
        load_indication_rules(rules).select(
            F.col("id").alias("_rule_id"), F.col("effect_delay_days").alias("_delay")
        )
    )
    joined = ind.join(dim, ind["score_rule_id"] == dim["_rule_id"], "left")
    return joined.withColumn(
        "lag", F.coalesce(F.col("_delay"), F.lit(0).cast("bigint"))
    ).drop("_rule_id", "_delay")


def join_seasonal_weight(ind: DataFrame, weights: DataFrame, element_rules: DataFrame | None = None) -> DataFrame:
    """Adds wt for the publication month-day; 0 when the alert has no time rule.

    The weight table has 366 rows per alert with a time rule, so its size is
    bounded by 366 times the number of element rules, which is cheap to count.
    """
    dim = broadcast_if_small(
        weights.select(
            F.col("alert_event_id").alias("_w_alert"),
            F.col("month_day").alias("_w_md"),
            F.col("wt").alias("_wt"),
        ),
        bound_by=element_rules,
        rows_per_bound_row=366 if element_rules is not None else 1,
    )
    md = F.date_format("pub_date", "MM-dd")
    joined = ind.join(
        dim, (ind["alert_event_id"] == dim["_w_alert"]) & (md == dim["_w_md"]), "left"
    )
    return joined.withColumn("wt", F.coalesce(F.col("_wt"), F.lit(0.0))).drop(
        "_w_alert", "_w_md", "_wt"
    )


def scoring_inputs(
    docs: DataFrame, alerts: DataFrame, rules: DataFrame, element_rules: DataFrame
) -> DataFrame:
    """Every kept, dated indication with base, half_life, lag and wt attached.

    None of these depends on the as-of day, so they are computed once per run.
    """
    ind = indications(docs).where(F.col("pub_date").isNotNull())
    ind = join_half_life(ind, alerts)
    ind = join_effect_delay(ind, rules)
    return join_seasonal_weight(ind, seasonal_weights(element_rules), element_rules)


# -------------------------------------------------------------------- decay


def decay_value(base: Column, age: Column, lag: Column, half_life: Column, wt: Column) -> Column:
    """round_half_up(base * 0.5^(|age - lag| / h) * wt, 2) in double precision."""
    exponent = F.abs(age - lag) / half_life
    return F.round(base * F.pow(F.lit(0.5), exponent) * wt, 2)


def age_days(pub_date: Column, as_of_date: Column) -> Column:
    """Absolute whole calendar days between the publication date and the as-of date."""
    return F.abs(F.datediff(as_of_date, F.to_date(pub_date)))


def in_window(pub_date: Column, as_of: Column) -> Column:
    """as_of - 365 days < pub_date <= as_of."""
    return (pub_date > as_of - F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")) & (pub_date <= as_of)


def event_age_days(docs: DataFrame, as_of) -> DataFrame:
    pub = parse_pub_date("pub_date")
    d = F.to_date(times.to_ntz(as_of))
    return (
        docs.select("event_id", pub.alias("pub"))
        .where(F.col("pub").isNotNull())
        .select("event_id", age_days(F.col("pub"), d).cast("int").alias("age"))
    )


def decay_scores(inputs: DataFrame, as_of) -> DataFrame:
    """Decayed value per indication in the window ending at ``as_of``."""
    t = times.to_ntz(as_of)
    return inputs.where(in_window(F.col("pub_date"), t)).select(
        "event_id",
        "pos",
        "alert_event_id",
        decay_value(
            F.col("base"), age_days(F.col("pub_date"), F.to_date(t)), F.col("lag"),
            F.col("half_life"), F.col("wt"),
        ).alias("value"),
    )
