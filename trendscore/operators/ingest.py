"""Decoding message payloads: searches and crawled articles.

A message table has ``msg_offset``, ``msg_partition``, ``msg_time`` and the raw
``value``.  Redelivered copies share an offset and are one record.  Decoding
never fails a batch: every record is either accepted or rejected with a reason,
and accepted plus rejected records are all records.

Searches are ``{"query": ..., "time": "yyyy-MM-dd HH:mm:ss"}``; the time is read
with the lenient roll-over rule and must be a non-empty JSON string.  Articles
carry twenty camelCase keys that become lower-case typed columns; time fields
may be date-time text or epoch milliseconds; tokens come as an array or as a
string holding one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscore.functions import json as js
from trendscore.functions import times

MALFORMED = "malformed"
MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"
BAD_LENGTH = "bad_length"
BAD_PUBDATE = "bad_pubdate"
BAD_SOURCETYPE = "bad_sourcetype"

# Article text fields: JSON key -> column name.
ARTICLE_TEXT_FIELDS = [
    ("author", "author"),
    ("content", "content"),
    ("contentTranslated", "contenttranslated"),
    ("id", "id"),
    ("infoId", "infoid"),
    ("language", "language"),
    ("sourceDetail", "sourcedetail"),
    ("sourceId", "sourceid"),
    ("sourceUrl", "sourceurl"),
    ("taskTokens", "tasktokens"),
    ("title", "title"),
    ("titleTranslated", "titletranslated"),
]
ARTICLE_LENGTH_FIELDS = [
    ("contentLength", "contentlength"),
    ("contentTranslatedLength", "contenttranslatedlength"),
]
# Article token fields: JSON key -> column name and whether it is an integer.
TOKEN_FIELDS = [
    ("cleandText", "cleandtext", False),
    ("codeLevel1", "codelevel1", True),
    ("codeLevel2", "codelevel2", True),
    ("elementId", "elementid", False),
    ("frequency", "frequency", True),
    ("infoId", "infoid", False),
    ("text", "text", False),
    ("type", "type1", False),
]
TOKEN_TYPE = (
    "array<struct<cleandtext:string,codelevel1:int,codelevel2:int,elementid:string,"
    "frequency:int,infoid:string,text:string,type1:string>>"
)
ARTICLE_COLUMNS = [
    "msg_offset", "author", "content", "contentlength", "contenttranslated",
    "contenttranslatedlength", "id", "infoid", "language", "pubdate", "pubday",
    "sourcedetail", "sourceid", "sourceurl", "tasktokens", "title", "titletranslated",
    "tokens", "updatetime", "uptime", "sourcetype",
]


def records(messages: DataFrame) -> DataFrame:
    """One row per record: copies sharing a msg_offset collapse.

    Copies are identical rows, so a whole-row ``distinct`` is exact; it plans
    as a hash aggregation with a map-side combine (a key-only dedupe would need
    ``first`` over strings, which falls back to a sort-based aggregation).
    """
    return messages.distinct()


# ----------------------------------------------------------------- searches


def _search_fields(messages: DataFrame) -> DataFrame:
    return js.evaluate_once(messages, js.parse("value"), "_v").select(
        "*",
        js.is_object(F.col("_v")).alias("_obj"),
        js.field_type(F.col("_v"), "time").alias("_time_type"),
        js.text(F.col("_v"), "time").alias("_time_text"),
        js.text(F.col("_v"), "query").alias("_query"),
    ).transform(lambda df: js.evaluate_once(df, times.lenient_timestamp(F.col("_time_text")), "_lenient"))


def _search_reason(c_obj: Column, t_type: Column, t_text: Column, lenient: Column) -> Column:
    missing = t_type.isNull() | (t_type == "VOID") | ((t_type == "STRING") & (t_text == ""))
    return (
        F.when(~c_obj, F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_TIME))
        .when((t_type != "STRING") | lenient.isNull(), F.lit(BAD_TIME))
    )


def classify_searches(messages: DataFrame) -> DataFrame:
    """Every search message with query, lenient time and a reject reason (null if accepted)."""
    f = _search_fields(messages)
    reason = _search_reason(F.col("_obj"), F.col("_time_type"), F.col("_time_text"), F.col("_lenient"))
    return f.select(
        *[c for c in messages.columns],
        F.col("_query").alias("query"),
        F.col("_lenient").alias("time"),
        F.col("_time_text").alias("time_text"),
        F.col("_time_type").alias("time_type"),
        reason.alias("reason"),
    )


def decode_searches(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    src = records(messages) if dedupe else messages
    c = classify_searches(src)
    return c.where(F.col("reason").isNull()).select("msg_offset", "query", "time", *[
        x for x in ("msg_time",) if x in src.columns
    ])


def reject_bad_searches(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    src = records(messages) if dedupe else messages
    c = classify_searches(src)
    return c.where(F.col("reason").isNotNull()).select("msg_offset", "value", "reason")


def validate_event_times(messages: DataFrame) -> DataFrame:
    """Lenient and strict readings of every string 'time' of JSON-object records."""
    f = _search_fields(records(messages))
    return f.where(F.col("_obj") & (F.col("_time_type") == "STRING")).select(
        "msg_offset",
        F.col("_time_text").alias("time_text"),
        F.col("_lenient").alias("lenient"),
        times.strict_timestamp(F.col("_time_text")).alias("strict"),
        F.col("_lenient").isNotNull().alias("valid"),
    )


def derive_day_keys(searches: DataFrame) -> DataFrame:
    """Text year / month / day keys from the parsed time of accepted searches."""
    return searches.select("msg_offset", *times.day_keys(F.col("time")))


# ----------------------------------------------------------------- articles


def _tokens(v: Column) -> Column:
    """Typed token array from an array or a string holding one; stops at the first bad element."""
    t_type = js.field_type(v, "tokens")
    as_text = js.text(v, "tokens")
    source = (
        F.when(t_type.startswith("ARRAY"), js.field(v, "tokens"))
        .when(t_type == "STRING", js.parse(as_text))
    )
    elements = F.try_variant_get(source, "$", "array<variant>")
    bad = F.transform(
        elements,
        lambda e: e.isNull() | F.is_variant_null(e) | ~F.coalesce(js.is_object(e), F.lit(False)),
    )
    first_bad = F.array_position(bad, True)
    good = F.when(first_bad == 0, elements).otherwise(F.slice(elements, 1, first_bad - 1))

    def typed(e: Column) -> Column:
        parts = []
        for key, name, integer in TOKEN_FIELDS:
            if integer:
                val = F.when(
                    js.is_integer_type(js.field_type(e, key)),
                    F.try_variant_get(e, f"$.{key}", "int"),
                )
            else:
                val = F.try_variant_get(e, f"$.{key}", "string")
            parts.append(val.alias(name))
        return F.struct(*parts)

    return F.coalesce(
        F.transform(good, typed),
        F.array().cast(TOKEN_TYPE),
    ).cast(TOKEN_TYPE)


def _length(v: Column, key: str) -> tuple[Column, Column]:
    """(value, bad) for a length field: JSON integer or digit string, else bad."""
    t = js.field_type(v, key)
    txt = js.text(v, key)
    from_int = F.when(js.is_integer_type(t), F.try_variant_get(v, f"$.{key}", "int"))
    from_text = F.when((t == "STRING") & txt.rlike(r"^[0-9]+\z"), txt.try_cast("int"))
    value = F.coalesce(from_int, from_text)
    absent = t.isNull() | (t == "VOID")
    return value, ~absent & value.isNull()


def classify_articles(messages: DataFrame) -> DataFrame:
    """Every article record typed, with a reject reason (null if accepted)."""
    v = F.col("_v")
    base = js.evaluate_once(messages, js.parse("value"), "_v")
    cols = [F.col("msg_offset"), F.col("value"), F.col("msg_time")] if "msg_time" in messages.columns else [F.col("msg_offset"), F.col("value")]
    typed = [js.text(v, key).alias(name) for key, name in ARTICLE_TEXT_FIELDS]
    bad_len = F.lit(False)
    for key, name in ARTICLE_LENGTH_FIELDS:
        value, bad = _length(v, key)
        typed.append(value.alias(name))
        bad_len = bad_len | bad
    typed += [
        times.normalize_timestamp(js.text(v, "pubDate")).alias("pubdate"),
        times.normalize_date(js.text(v, "pubDay")).alias("pubday"),
        times.normalize_timestamp(js.text(v, "updateTime")).alias("updatetime"),
        times.normalize_timestamp(js.text(v, "uptime")).alias("uptime"),
        js.text(v, "sourceType").alias("sourcetype"),
        _tokens(v).alias("tokens"),
    ]
    out = base.select(*cols, js.is_object(v).alias("_obj"), bad_len.alias("_bad_len"), *typed)
    reason = (
        F.when(~F.col("_obj"), F.lit(MALFORMED))
        .when(F.col("_bad_len"), F.lit(BAD_LENGTH))
        .when(F.col("pubdate").isNull(), F.lit(BAD_PUBDATE))
        .when(F.col("sourcetype").isNull() | (F.col("sourcetype") == ""), F.lit(BAD_SOURCETYPE))
    )
    return out.withColumn("reason", reason).drop("_obj", "_bad_len")


def decode_articles(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    src = records(messages) if dedupe else messages
    c = classify_articles(src)
    extra = ["msg_time"] if "msg_time" in src.columns else []
    return c.where(F.col("reason").isNull()).select(*ARTICLE_COLUMNS, *extra)


def reject_bad_articles(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    src = records(messages) if dedupe else messages
    return classify_articles(src).where(F.col("reason").isNotNull()).select("msg_offset", "value", "reason")


def decode_article_tokens(articles: DataFrame) -> DataFrame:
    """One row per decoded token of accepted articles, with its position."""
    return articles.select("msg_offset", F.posexplode("tokens").alias("pos", "t")).select(
        "msg_offset",
        F.col("pos").cast("int").alias("pos"),
        *[F.col(f"t.{name}").alias(name) for _, name, _ in TOKEN_FIELDS],
    )


def normalize_timestamps(messages: DataFrame) -> DataFrame:
    v = F.col("_v")
    return (
        records(messages)
        .select("msg_offset", js.parse("value").alias("_v"))
        .where(js.is_object(v))
        .select(
            "msg_offset",
            times.normalize_timestamp(js.text(v, "pubDate")).alias("pub_date"),
            times.normalize_timestamp(js.text(v, "updateTime")).alias("update_time"),
            times.normalize_timestamp(js.text(v, "uptime")).alias("up_time"),
        )
    )


def normalize_dates(messages: DataFrame) -> DataFrame:
    v = F.col("_v")
    return (
        records(messages)
        .select("msg_offset", js.parse("value").alias("_v"))
        .where(js.is_object(v))
        .select("msg_offset", times.normalize_date(js.text(v, "pubDay")).alias("pub_day"))
    )


def article_partition_keys(articles: DataFrame) -> DataFrame:
    """Adds the text year / month / day of pubdate (sourcetype is kept as given)."""
    return articles.select("*", *times.day_keys(F.col("pubdate")))
