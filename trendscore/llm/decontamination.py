"""Benchmark passages in training documents, found by winnowing, in Spark expressions only.

Every run of ``KGRAM`` words of a text has a hash, and of every ``SPAN`` words, that is of
``SPAN - KGRAM + 1`` neighbouring runs, the smallest hash is kept.  A span of ``SPAN`` words
that two texts share has the same smallest hash in both, so a join on kept hashes misses no
shared span.  It leaves few documents; in these, every span is compared with those of the
benchmark, and the hits are extended to all words inside them.  Benchmark items shorter than
a span are one window as a whole, looked up by a hash of all runs of their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscore.llm.expressions import bind
from trendscore.llm.tables import BENCHMARK, DOCUMENTS
from trendscore.sources.tables import broadcast_if_small, read_table

SPAN = 10
KGRAM = 5
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _SEPARATORS), "")


def _firsts(array: Column, size: int) -> Column:
    """Where runs of ``size`` elements begin, from 0."""
    last = F.size(array) - size
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _elements(array: Column, first: Column, size: int) -> list[Column]:
    """Neighbouring elements one by one; slice() would copy the whole array each time."""
    return [F.get(array, first + k) for k in range(size)]


def runs(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` words, by its first word."""
    return bind(words, lambda w: F.transform(_firsts(w, size), lambda i: F.xxhash64(*_elements(w, i, size))))


def kept_hashes(hashes: Column, window: int) -> Column:
    """The distinct smallest hashes of every ``window`` neighbouring ones."""
    return F.array_distinct(bind(hashes, lambda h: F.transform(_firsts(h, window), lambda i: F.least(*_elements(h, i, window)))))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Documents that contain benchmark windows: doc_id, item_ids, hit_words.

    A window is ``SPAN`` consecutive words of an item, or all words of a shorter one.
    ``item_ids`` lists the items with a window in the document, ``hit_words`` the positions,
    from 0, of the words inside any occurrence.  Documents without a hit, null and empty
    texts and items without words give no row.  ``doc_id`` is taken as unique; repeated
    documents would be joined into one.  Repeated items count by their ids.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), words_of(F.col(item_text)).alias("words")).where(F.size("words") > 0)
    short = sorted(r[0] for r in items.where(F.size("words") < SPAN).select(F.size("words")).distinct().collect())
    documents = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    splitted = documents.select("doc_id", words_of(F.col("text")).alias("words"))

    # Outer explodes: a plain one makes Spark filter on the array first, and so compute it twice.
    kept = F.explode_outer(kept_hashes(runs(F.col("words"), KGRAM), SPAN - KGRAM + 1)).alias("print")
    theirs = items.where(F.size("words") >= SPAN).select(kept).distinct()
    ours = splitted.select("doc_id", kept)
    candidates = ours.join(broadcast_if_small(theirs), "print", "left_semi").select("doc_id")
    windows = items.where(F.size("words") >= SPAN).select("item_id", F.lit(SPAN).alias("size"), F.explode_outer(runs(F.col("words"), SPAN)).alias("window"))
    for size in short:
        whole = items.where(F.size("words") == size).select("item_id", F.lit(size).alias("size"), F.explode_outer(runs(F.col("words"), size)).alias("window"))
        found = splitted.select("doc_id", F.explode_outer(F.array_distinct(runs(F.col("words"), size))).alias("window"))
        candidates = candidates.union(found.join(broadcast_if_small(whole.select("window").distinct()), "window", "left_semi").select("doc_id"))
        windows = windows.union(whole)

    suspects = documents.join(candidates.distinct(), "doc_id", "left_semi").select("doc_id", words_of(F.col("text")).alias("words"))
    spans = None
    for size in [SPAN, *short]:
        own = suspects.select("doc_id", F.lit(size).alias("size"), F.posexplode_outer(runs(F.col("words"), size)).alias("at", "window"))
        spans = own if spans is None else spans.union(own)
    hits = spans.join(broadcast_if_small(windows.distinct()), ["size", "window"])
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("size") - 1))))
    return hits.groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids"), covered.alias("hit_words"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, those inside benchmark windows, and the items they come from."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, BENCHMARK))
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    ids = F.array_sort(F.transform(F.coalesce("item_ids", F.array()), lambda i: i.cast("string")))
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    return counted.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("hit_words").isNull(), F.lit(0)).otherwise(n_hit).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain benchmark windows."""
    return docs.join(find_contamination(docs, benchmark).select("doc_id"), "doc_id", "left_anti")
