"""Quality of documents, voted by their nearest labelled neighbours.

A text is described by how often short patterns of character classes occur in it (letters of
either case, digits, and each punctuation mark as itself) and by how often words repeat at
once.  Latent semantic analysis of a bounded labelled sample turns these frequencies into a
short vector.  The labelled vectors go to all tasks, which take the cosine of every document
with every one of them, in blocks, and let the nearest vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendscore.llm.samples import hashed_sample
from trendscore.llm.tables import DOCUMENTS, LABELS
from trendscore.llm.words import SPACED, blocks, find_words, mix
from trendscore.sources.tables import read_table

# The bound on labelled documents that the model learns from and sends to all tasks.
SAMPLE_ROWS = 4000
TERMS = 1024
DIMENSIONS = 48
NEIGHBOURS = 20
ACCEPT = 0.3
# A document is held out of learning if its crc32 leaves no remainder here.
FOLDS = 5

_CLASSES = np.arange(256, dtype=np.uint64)
_CLASSES[list(b"abcdefghijklmnopqrstuvwxyz")] = 1
_CLASSES[128:] = 1
_CLASSES[65:91] = 2
_CLASSES[48:58] = 3


def term_frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the relative term frequencies of each text of a block."""
    rows, n = len(offsets) - 1, len(data)
    row_of = np.repeat(np.arange(rows), np.diff(offsets))
    classes = _CLASSES[data]
    pattern = classes.copy()
    pattern[1:] |= classes[:-1] << np.uint64(8)
    pattern[2:] |= classes[:-2] << np.uint64(16)
    term = (mix(pattern) % np.uint64(TERMS - 2)).astype(np.int64)
    counts = np.bincount(row_of * TERMS + term, minlength=rows * TERMS).reshape(rows, TERMS).astype(np.float32)
    words = find_words(data, offsets, SPACED)
    word_row = np.repeat(np.arange(rows), np.diff(words.first))
    for k in (1, 2):  # a repeated word weighs as much as a word of text
        again = (words.code[k:] == words.code[:-k]) & (word_row[k:] == word_row[:-k])
        counts[:, TERMS - k] = 6 * np.bincount(word_row[k:][again], minlength=rows)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


class Neighbours(NamedTuple):
    """Projection of term frequencies, and the labelled vectors it gives, of length 1."""

    mean: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        vectors = (terms - self.mean) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled texts."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        near = self.project(terms) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, nearest, 1), 1e-6).astype(np.float64) ** 4
        return np.clip((weight * self.labels[nearest]).sum(1) / weight.sum(1), 0, 1)


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Neighbours:
    """Fit on about ``sample_rows`` rows of (doc_id, text, label); null labels are left out."""
    sample = hashed_sample(labelled.where("label is not null"), "doc_id", sample_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column(1)):
                terms = [t.tobytes() for t in term_frequencies(data, offsets).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(terms)), batch.column(2).slice(row, len(terms)), pa.array(terms, pa.binary())], ["doc_id", "label", "terms"])

    rows = sample.select(F.col("doc_id").cast("string"), "text", F.col("label").cast("double")).mapInArrow(describe, "doc_id string, label double, terms binary").collect()
    rows.sort(key=lambda r: (r.doc_id or "", r.label, bytes(r.terms)))
    terms = np.array([np.frombuffer(r.terms, np.float16) for r in rows], np.float32).reshape(-1, TERMS)
    mean = terms.mean(0) if len(terms) else np.zeros(TERMS, np.float32)
    _, axes = np.linalg.eigh(((terms - mean).T @ (terms - mean)).astype(np.float64))
    model = Neighbours(mean, axes[:, ::-1][:, :DIMENSIONS].astype(np.float32), np.zeros((0, DIMENSIONS), np.float32), np.array([r.label for r in rows]))
    return model._replace(vectors=model.project(terms))


def score_quality(docs: DataFrame, model: Neighbours, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; higher is likelier good.

    Null texts score like empty ones.  Every row is kept, repeated ones too, and an existing
    column named ``into`` is replaced.  A model without labelled rows gives 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    kept = docs.drop(into)
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Neighbours(*shared.value)
        for batch in batches:
            scores = [voters.vote(term_frequencies(data, offsets)) for _, data, offsets in blocks(batch.column(at))]
            scores = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, into])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(into, T.DoubleType())]))


def held_out(doc_id: str = "doc_id", folds: int = FOLDS, fold: int = 0):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> Neighbours:
    """The model for the quality labels of documents outside the held-out fold."""
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return learn(docs.select("doc_id", "text").join(known, "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    scored = score_quality(docs, learn_from_labels(docs, read_table(spark, tables_dir, LABELS)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
