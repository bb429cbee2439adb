"""Allow and block lists for URLs, by a sort-merge range join.

The labels of a host in reverse order, each with a dot behind it, make a key that begins
with the keys of all domains above it: a rule for a domain holds on one interval of keys.
Intervals of nested domains are nested too.  So pages and rules are sorted by key together,
and one sweep keeps a stack of the domains that are open at each page.

Key ranges are cut at keys of a small, evenly spread sample of pages, page ids included, so
that a host with many pages is shared out.  A rule goes to each range that it reaches into.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscore.llm.tables import PAGES
from trendscore.sources.tables import read_table

RULES = "host string, path string, verdict string"
DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"
# Pages per key range, and sampled keys per range from which the cuts are taken.
RANGE_ROWS = 200_000
KEYS_PER_CUT = 20


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text from the end of the host to the next ``?``, ``#`` or end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def domain_key(host: Column) -> Column:
    """Reversed labels, each followed by a dot: ``a.example.net`` gives ``net.example.a.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge pages sorted by key; rules come before the pages of their interval."""
    current, stack = None, []
    for batch in batches:
        found = []
        for part, key, host, path, verdict in zip(batch["part"], batch["key"], batch["host"], batch["path"], batch["verdict"]):
            if part != current:
                current, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, []))
                stack[-1][1].append((len(host) + len(path), len(host), verdict == "block", path, host + path, verdict))
            else:
                fitting = [r for _, rules in stack for r in rules if path.startswith(r[3])]
                found.append(max(fitting)[-2:] if fitting else (None, None))
        pages = batch[batch["verdict"].isna()]
        rules, verdicts = zip(*found) if found else ((), ())
        yield pd.DataFrame({"row": pages["row"], "host": pages["host"], "path": pages["path"],
                            "rule": pd.Series(rules, pages.index, object), "verdict": pd.Series(verdicts, pages.index, object)})


def judge_urls(pages: DataFrame, rules: DataFrame, row_id: str = "page_id", url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    A rule (host, path, verdict) fits its host and all subdomains if the URL's path starts
    with the rule's.  Of several the longest wins, then the one with the longer host, then a
    block.  Pages without a fitting rule, null URLs among them, get a null rule and the
    default verdict.  Repeated pages are judged once each; incomplete rules are ignored, and
    so are columns beyond those named.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(row_id).alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    urls = urls.withColumn("key", domain_key(F.col("host")))
    place = F.concat("key", F.lit("\0"), F.sha1(F.concat_ws("\0", "path", F.col("row").cast("string"))))
    n = urls.count()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // RANGE_ROWS))
    spread = urls.select(place.alias("place")).orderBy(F.xxhash64("place")).limit(parts * KEYS_PER_CUT)
    sampled = sorted(r.place for r in spread.collect())
    cuts = F.array(*map(F.lit, sampled[KEYS_PER_CUT::KEYS_PER_CUT])).cast("array<string>")

    def part_of(text: Column) -> Column:
        return F.size(F.filter(cuts, lambda cut: cut <= text))

    known = rules.where("host is not null and path is not null and verdict is not null")
    known = known.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict").distinct().withColumn("key", domain_key(F.col("host")))
    last = part_of(F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/")))  # '/' follows '.'
    spans = known.withColumn("part", F.explode(F.sequence(part_of(F.col("key")), last)))
    columns = ["part", "key", "row", "host", "path", "verdict"]
    both = (
        urls.withColumn("part", part_of(place)).withColumn("verdict", F.lit(None).cast("string")).select(columns)
        .unionByName(spans.withColumn("row", F.lit(None).cast(urls.schema["row"].dataType)).select(columns))
    )
    swept = (
        both.repartition(parts, "part").sortWithinPartitions("part", "key", F.col("verdict").isNull())
        .mapInPandas(_sweep, f"row {urls.schema['row'].dataType.simpleString()}, host string, path string, rule string, verdict string")
    )
    return swept.select(F.col("row").alias(row_id), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page's URL judged by the default rules."""
    return judge_urls(read_table(spark, tables_dir, PAGES).select("page_id", "url"), spark.createDataFrame(DEFAULT_RULES, RULES))
