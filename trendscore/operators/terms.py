"""Words: splitting queries, counting and ranking them.

Queries are folded (NFKC, lower case) and cut into Han runs and ``[a-z0-9]``
runs.  A Latin or digit run is one word.  Inside a Han run every substring of
two or more characters that is a dictionary word is a word, overlaps allowed,
as a fine-grained dictionary segmenter emits them.  Each place in a run is
joined by its first two characters with the dictionary words that begin so, and
the whole word is compared then; the dictionary is broadcast after a size check.

Leaderboards count words with a partial (map-side) aggregation and rank with a
deterministic order: count descending, then the word ascending in code-point
order (binary string order), nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscore.functions.text import HAN_RUN, nfkc_lower, word_runs
from trendscore.operators.topk import number_rows, top_k_per_group
from trendscore.sources.tables import broadcast_if_small

MIN_WORD_LENGTH = 2
TOP_K = 100


def dictionary_words(dictionary: DataFrame) -> DataFrame:
    """Distinct folded, trimmed dictionary words of two or more characters."""
    return (
        dictionary.select(F.trim(nfkc_lower(F.col("word"))).alias("token"))
        .where(F.length("token") >= MIN_WORD_LENGTH)
        .distinct()
    )


def tokenize(searches: DataFrame, dictionary: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: the kept columns, start and token.

    ``searches`` needs ``query``; ``keep`` lists the columns carried to each
    word row (default ``msg_offset``).
    """
    keep = keep if keep is not None else ["msg_offset"]
    runs = searches.where(F.col("query").isNotNull()).select(
        *keep, F.explode(word_runs(F.col("query"))).alias("r")
    ).select(*keep, F.col("r.start").alias("start"), F.col("r.run").alias("run"), F.col("r.han").alias("han"))

    # A Latin run is one word; in a Han run a word may begin at every character but the last.
    han, i = F.col("han"), F.col("i")
    whole = runs.where(~han | (F.length("run") >= MIN_WORD_LENGTH))
    places = F.sequence(F.lit(0), F.length("run") - MIN_WORD_LENGTH)
    begun = whole.select("*", F.explode(F.when(han, places).otherwise(F.array(F.lit(0)))).alias("i")).select(
        "*", F.when(han, F.substring("run", i + 1, F.lit(MIN_WORD_LENGTH))).otherwise(F.col("run")).alias("head")
    )
    words = dictionary_words(dictionary).where(F.col("token").rlike(f"^{HAN_RUN}\\z"))
    known = broadcast_if_small(words.select(F.substring("token", 1, MIN_WORD_LENGTH).alias("head"), F.col("token").alias("word")))
    follows = F.substring("run", i + 1, F.length("word")) == F.col("word")
    matched = begun.join(known, (begun["head"] == known["head"]) & follows, "left").where(~han | F.col("word").isNotNull())
    return matched.select(*keep, (F.col("start") + i).alias("start"), F.coalesce("word", "run").alias("token"))


def hot_words(words: DataFrame) -> DataFrame:
    """Words longer than one character (code points)."""
    return words.where(F.length("token") >= MIN_WORD_LENGTH)


def term_counts(words: DataFrame, column: str = "word") -> DataFrame:
    """Occurrences per distinct word, null being one group."""
    return words.groupBy(F.col(column).alias("token")).agg(F.count(F.lit(1)).alias("count"))


def _rank_order():
    return [F.desc("count"), F.asc_nulls_last(F.col("token").cast("binary"))]


def top_terms(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent words, ranked 1..k (planned as a take-ordered top-k)."""
    top = counts.orderBy(*_rank_order()).limit(k)
    w = Window.orderBy(*_rank_order())
    return top.select(F.row_number().over(w).alias("rank"), "token", "count")


def rank_all_terms(counts: DataFrame) -> DataFrame:
    """Rank every word by count, ties by word, without funnelling all rows through one task."""
    keyed = counts.select("token", "count", F.col("token").cast("binary").alias("_key"))
    ranked = number_rows(keyed, [], [F.desc("count"), F.asc_nulls_last("_key")], name="rank")
    return ranked.select("rank", "token", "count")


def top_terms_per_group(words: DataFrame, keys: list[str], k: int = TOP_K) -> DataFrame:
    """Top-k words within each group of ``keys`` (counts are aggregated first).

    Ranking first within hash buckets of the word keeps a group with a huge
    vocabulary spread over several tasks.
    """
    counts = words.groupBy(*keys, F.col("word").alias("token")).agg(F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(counts, keys, _rank_order(), k, salt=F.col("token"))
    return top.select(*keys, F.col("rank").cast("int").alias("rank"), "token", "count")
