"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard transform) turns
a unit vector; its code is the signed axis then nearest to it.  Vectors at a small angle
mostly share the code.  Many vectors need finer codes, made of one axis from each of several
rotations.  Every table has rotations of its own and files each vector once; a query looks
into its several likeliest codes in each.  All vectors found there are compared with the query
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendscore.llm.tables import EMBEDDINGS
from trendscore.sources.tables import read_table

TABLES = 10
# Codes a query looks into for each rotation; with several, this many to that power.
PROBES = 14
# Query rows and their codes made at once.
PROBE_ROWS = 50_000
# Vectors wanted per code; a table chains as many rotations as that takes.
CODE_ROWS = 2_000
# Vectors compared at once; larger codes are split into blocks of about this many.
BLOCK_ROWS = 20_000
QUERY_STEP = 50
NEAREST = 5


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-randomly rotated copies, padded to a power of two."""
    width = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    for sign in signs:
        out = out * sign
        half = 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), width)
            half *= 2
        out /= math.sqrt(width)
    return out


def effort(chained: int) -> tuple[int, int]:
    """Tables and probes that keep recall over 0.9 for any number of rotations.

    A code of several axes is missed more easily: of neighbours at cosine 0.5 with 64
    components, one table finds 0.52 by one rotation, 0.31 by two and 0.18 by three.
    """
    return TABLES << (chained - 1), PROBES**chained


def codes(vectors: np.ndarray, table: int, chained: int, probes: int) -> np.ndarray:
    """For each vector its best ``probes`` codes in a table, likeliest first.

    A code has a signed axis of every rotation.  It is the less likely the more its axes fall
    short of the nearest ones, by the sum of squares over all rotations.
    """
    found, short = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    for k in range(chained):
        turned = rotate(vectors, table * 64 + k)
        both = np.concatenate([turned, -turned], 1)
        axes = np.argsort(-both, 1, kind="stable")[:, : min(probes, 3 * PROBES)]
        off = (both.max(1)[:, None] - np.take_along_axis(both, axes, 1)) ** 2
        found = (found[:, :, None] * both.shape[1] + axes[:, None, :]).reshape(len(vectors), -1)
        short = (short[:, :, None] + off[:, None, :]).reshape(len(vectors), -1)
        best = np.argsort(short, 1, kind="stable")[:, :probes]
        found, short = np.take_along_axis(found, best, 1), np.take_along_axis(short, best, 1)
    return found


def _file(chained: int, tables: int, probes: int):
    step = max(PROBE_ROWS // probes, 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["vector"].map(len)):
                for rows in (same.iloc[k : k + step] for k in range(0, len(same), step)):
                    vectors = np.stack(rows["vector"]).astype(np.float64)
                    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                    for table in range(tables):
                        found = codes(vectors, table, chained, probes)
                        filed = rows.iloc[np.repeat(np.arange(len(rows)), found.shape[1])]
                        yield pd.DataFrame({"id": filed["id"], "vector": filed["vector"], "bin": [f"{width}/{table}/{c}" for c in found.ravel()]})

    return run


def _compare(nearest: int):
    def run(queries: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query": pd.Series(dtype="int64"), "id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        if not len(queries) or not len(base):
            return empty
        ids = base["id"].to_numpy()
        order = np.argsort(ids)
        theirs = np.stack(base["vector"])[order].astype(np.float64)
        norms, ids, out = np.linalg.norm(theirs, axis=1), ids[order], [empty]
        for query, vector in zip(queries["id"], queries["vector"]):
            vector = np.asarray(vector, np.float64)
            # The same sum for equal vectors, wherever they stand, so that their scores tie.
            score = np.einsum("ij,j->i", theirs, vector) / (norms * np.linalg.norm(vector))
            best = np.argsort(-score, kind="stable")[:nearest]
            out.append(pd.DataFrame({"query": query, "id": ids[best], "score": score[best]}))
        return pd.concat(out[1:])

    return run


def search(base: DataFrame, queries: DataFrame, nearest: int = NEAREST, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``nearest`` vectors of ``base`` found for each query: query_id, rank, vec_id, score.

    The score is the cosine in double precision; ties go to the smaller id, and a query never
    finds its own id.  Vectors that are null, empty, zero, or hold null or non-finite
    components take no part.  Ids are taken as unique; a repeated row counts once.
    Vectors of different lengths are never compared.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(embedding).cast("array<double>")
        good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(vector, lambda x: x != 0)
        return df.where(good & F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("id"), vector.alias("vector")).distinct()

    spark = base.sparkSession
    # Of equal vectors only the first ids can be among the nearest, one more for the query's own.
    known = usable(base).withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    known = known.where(F.col("place") <= nearest + 1).drop("place")
    asked = usable(queries)
    distinct = asked.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")
    n, width = known.agg(F.count("id"), F.max(F.size("vector"))).first()
    axes = 2 << max((width or 1) - 1, 0).bit_length()
    chained = max(1, round(math.log(max(n, 1) / CODE_ROWS, axes)))

    tables, probes = effort(chained)

    schema = "id long, vector array<double>, bin string"
    filed = known.mapInPandas(_file(chained, tables, 1), schema)
    probing = distinct.mapInPandas(_file(chained, tables, probes), schema)
    # Few codes fill more than a block, so these are sent to the vectors and not the vectors to them.
    large = filed.groupBy("bin").agg(F.ceil(F.count("id") / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    filed = filed.join(F.broadcast(large), "bin", "left").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")).drop("blocks")
    probing = probing.join(F.broadcast(large), "bin", "left").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).drop("blocks")
    found = (
        probing.groupBy("bin", "block").cogroup(filed.groupBy("bin", "block"))
        .applyInPandas(_compare(nearest + 1), "query long, id long, score double").distinct()
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest + 1).drop("rank")
    # Back from distinct vectors to the queries that have them.
    first = asked.join(distinct.withColumnRenamed("id", "query"), "vector").select(F.col("id").alias("query_id"), "query")
    answers = first.join(found, "query").where(F.col("id") != F.col("query_id"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return answers.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= nearest).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest stored vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, EMBEDDINGS)
    return search(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
