"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes (spark, docs, tables folder) and returns documents; ``run`` stores the
result of every stage as Parquet in the shared work folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscore.llm import byte_bpe, decontamination, jaccard_join, quality, repeated_passages
from trendscore.llm.pretokens import tokenizer_file
from trendscore.llm.tables import BENCHMARK, DOCUMENTS, LABELS, unused_name
from trendscore.session import new_work_dir
from trendscore.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null texts are judged like empty ones."""
    model = quality.learn_from_labels(docs, read_table(spark, tables_dir, LABELS))
    score = unused_name(docs, "quality_score")
    scored = quality.score_quality(docs, model, into=score)
    return scored.where(F.col(score) >= quality.ACCEPT).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates; documents without words all stay."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; null and empty texts stay."""
    return repeated_passages.drop_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents free of benchmark passages, those without words included."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, BENCHMARK))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids, as packed 32-bit integers, and the number of them.

    Null and empty texts have no tokens."""
    encoded = byte_bpe.encode(docs, tokenizer_file(byte_bpe.VOCABULARY))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, DOCUMENTS)
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
