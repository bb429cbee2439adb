"""Languages of documents and of the spans within them.

Each word gets a score for every language from the byte trigrams in it.  The script of its
first letter narrows the languages down to those written in it.  A Viterbi pass over the
words then finds the best sequence of languages, where every change of language costs a
penalty, so that single odd words don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscore.llm.quality import held_out
from trendscore.llm.samples import hashed_sample
from trendscore.llm.tables import DOCUMENTS
from trendscore.llm.words import blocks, byte_mask, find_words, mix
from trendscore.sources.tables import read_table

# The bound on labelled documents that the model learns from.
SAMPLE_ROWS = 4000
TRIGRAMS = 1 << 15
SWITCH_PENALTY = 12.0
# A language is written in a script if at least this share of its words begins in it.
SCRIPT_SHARE = 0.01
FOLDS, HELD_OUT_FOLD = 4, 2
UNDETERMINED = "und"

# First code points of script ranges, in order, and their scripts.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"), (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"),
    (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1400, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"),
]
_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_NAMES = sorted({name for _, name in SCRIPT_RANGES})
_SCRIPTS = np.array([_NAMES.index(name) for _, name in SCRIPT_RANGES])
_LETTERS = byte_mask(bytes(b for b in range(128) if not chr(b).isalpha()))
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)


class WordTerms(NamedTuple):
    """Words of a block: their rows, bytes and scripts, and the trigram at each of their bytes."""

    first: np.ndarray
    size: np.ndarray
    start: np.ndarray
    script: np.ndarray
    trigram: np.ndarray  # of all word bytes, word after word


def word_terms(data: np.ndarray, offsets: np.ndarray) -> WordTerms:
    first, start, end, _ = find_words(data, offsets, _LETTERS)
    inside = _LETTERS[data]
    code = np.where(inside, _FOLDED[data], np.uint64(0))
    before, after = np.zeros_like(code), np.zeros_like(code)
    before[1:], after[:-1] = code[:-1], code[1:]
    trigram = mix((before << np.uint64(16)) | (code << np.uint64(8)) | after)[inside] % np.uint64(TRIGRAMS)
    lead = [data[np.minimum(start + k, max(len(data) - 1, 0))].astype(np.int64) for k in range(3)]
    point = np.where(lead[0] < 0xE0, (lead[0] & 31) << 6 | lead[1] & 63, (lead[0] & 15) << 12 | (lead[1] & 63) << 6 | lead[2] & 63)
    point = np.where(lead[0] < 0x80, lead[0], np.where(lead[0] < 0xF0, point, 0x20000))
    return WordTerms(first, end - start, start, _SCRIPTS[np.searchsorted(_STARTS, point, "right") - 1], trigram.astype(np.int64))


class Languages(NamedTuple):
    names: list[str]
    log_shares: np.ndarray  # trigram x language
    written_in: np.ndarray  # script x language

    def word_scores(self, terms: WordTerms) -> np.ndarray:
        """Log-likelihood of each word in each language; 0 where the script tells nothing."""
        if not len(terms.size):
            return np.zeros((0, len(self.names)), np.float32)
        begin = np.cumsum(terms.size) - terms.size
        scores = np.add.reduceat(self.log_shares[terms.trigram], begin, axis=0)
        possible = self.written_in[terms.script]
        scores[~possible] = -1e4
        scores[~possible.any(1)] = 0
        return scores

    def spans(self, terms: WordTerms) -> np.ndarray:
        """The language of every word on the best path through each row's words."""
        scores = self.word_scores(terms)
        counts = np.diff(terms.first)
        order = np.argsort(-counts, kind="stable")
        begin, counts = terms.first[:-1][order], counts[order]
        active = np.searchsorted(-counts, -np.arange(1, (counts[0] if len(counts) else 0) + 1), "right")
        came_from = np.zeros(scores.shape, np.int16)
        stay = np.arange(len(self.names), dtype=np.int16)
        total = np.zeros((len(counts), len(self.names)), np.float32)
        for step, n in enumerate(active):
            now, at = total[:n], begin[:n] + step
            best = now.argmax(1)
            changed = np.take_along_axis(now, best[:, None], 1) - SWITCH_PENALTY
            came_from[at] = np.where(now >= changed, stay, best[:, None])
            total[:n] = np.maximum(now, changed) + scores[at]
        path = np.zeros(len(scores), np.int16)
        state = total.argmax(1)
        for step in range(len(active) - 1, -1, -1):
            at = begin[: active[step]] + step
            path[at] = state[: active[step]]
            state[: active[step]] = came_from[at, path[at]]
        return path


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Languages:
    """Fit on about ``sample_rows`` rows of (doc_id, text, lang); null languages are left out."""
    sample = hashed_sample(labelled.where("lang is not null"), "doc_id", sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for row, data, offsets in blocks(batch.column(0)):
                terms = word_terms(data, offsets)
                ends = np.append(0, np.cumsum(terms.size))[terms.first]
                for k in range(len(offsets) - 1):
                    own = totals.setdefault(langs[row + k], np.zeros(TRIGRAMS + len(_NAMES), np.int64))
                    own[:TRIGRAMS] += np.bincount(terms.trigram[ends[k] : ends[k + 1]], minlength=TRIGRAMS)
                    own[TRIGRAMS:] += np.bincount(terms.script[terms.first[k] : terms.first[k + 1]], minlength=len(_NAMES))
        for lang, own in totals.items():
            term = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(term), pa.string()), pa.array(term), pa.array(own[term])], ["lang", "term", "n"])

    counted = sample.select("text", "lang").mapInArrow(count, "lang string, term long, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    rows = counted.collect()
    names = sorted({r.lang for r in rows})
    counts = np.zeros((TRIGRAMS + len(_NAMES), len(names)))
    for r in rows:
        counts[r.term, names.index(r.lang)] = r.n
    trigrams, scripts = counts[:TRIGRAMS] + 0.5, counts[TRIGRAMS:]
    shares = np.log(trigrams / trigrams.sum(0)).astype(np.float32)
    return Languages(names, shares, scripts >= np.maximum(SCRIPT_SHARE * scripts.sum(0), 1))


SPANS = "array<struct<lang:string,start:int,end:int>>"


def identify(docs: DataFrame, model: Languages, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score, spans.

    ``spans`` gives runs of words in one language by their UTF-8 bytes.  ``lang_pred`` has
    most bytes in them and ``score`` is its share.  Texts that are null, empty or without a
    letter are ``und`` with score 0, as is every text if nothing was learned.  Repeated rows
    are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    kind = docs.schema[doc_id].dataType.simpleString()
    span_type = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = Languages(*shared.value)
        names = np.array(languages.names, object)
        for whole in batches:
            # Texts of like length share a block, for the Viterbi pass takes as many steps as the longest has words.
            batch = whole.take(pc.sort_indices(pc.fill_null(pc.binary_length(whole.column(1)), 0)))
            for row, data, offsets in blocks(batch.column(1)):
                terms = word_terms(data, offsets)
                path = languages.spans(terms) if len(names) else np.zeros(len(terms.size), np.int16)
                langs, scores, spans = [], [], []
                for k, (a, b) in enumerate(zip(terms.first[:-1].tolist(), terms.first[1:].tolist())):
                    own = data[offsets[k] : offsets[k + 1]]
                    ascii_letter = (own[terms.start[a] - offsets[k]] < 128) if b > a else False
                    if b == a or not len(names) or not (ascii_letter or any(map(str.isalpha, own.tobytes().decode()))):
                        langs.append(UNDETERMINED), scores.append(0.0), spans.append([])
                        continue
                    size = np.bincount(path[a:b], terms.size[a:b], len(names))
                    langs.append(names[size.argmax()]), scores.append(float(size.max() / size.sum()))
                    cut = np.flatnonzero(np.diff(path[a:b])) + a + 1
                    begins, lasts = np.append(a, cut), np.append(cut, b) - 1
                    ends = terms.start[lasts] + terms.size[lasts] - offsets[k]
                    spans.append([{"lang": names[path[i]], "start": s, "end": e} for i, s, e in zip(begins, (terms.start[begins] - offsets[k]).tolist(), ends.tolist())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(langs)), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, span_type)],
                    ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, spans {SPANS}")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out fold."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    out = held_out(folds=FOLDS, fold=HELD_OUT_FOLD)
    return identify(docs, learn(docs.where(~out))).select("doc_id", out.alias("held_out"), "lang_pred", "score", "spans")
