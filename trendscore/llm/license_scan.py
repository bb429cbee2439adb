"""Licence texts, headers and notices in documents, by Dice coefficient over word bigrams.

A licence may fill a document, or stand anywhere in it, wrapped over lines or next to other
words.  So every run of words of a document is a passage to compare with the templates: twice
the number of common word bigrams over the sum of both numbers of bigrams.  A passage that
reaches the wanted coefficient has a good part of the template's bigrams, and most documents do
not have them; only the others are searched, from each bigram of the template on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscore.llm.tables import DOCUMENTS
from trendscore.sources.tables import read_table

TEMPLATES = "license string, template string"
# Short notices by which works name their licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]
MIN_DICE = 0.8


WORD = re.compile(r"[^\W_]+")


def known_templates() -> list[tuple[str, str]]:
    """The notices, and the full texts and standard file headers kept beside this module."""
    kept = [f for kind in ("texts", "headers") for f in files("trendscore.llm").joinpath("licenses", kind).iterdir()]
    return NOTICES + sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in kept)


class Matcher:
    """Templates, with their words and bigrams numbered."""

    def __init__(self, templates: list[tuple[str, str]], min_dice: float) -> None:
        split = [(name, [w.lower() for w in WORD.findall(text)]) for name, text in templates]
        split = [(name, words) for name, words in split if words]
        self.min_dice, self.names = min_dice, [name for name, _ in split]
        self.words = {w: i for i, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        # A template of one word counts as that word followed by nothing, number 0.
        self.single = np.array([len(words) == 1 for _, words in split], bool)
        counts = [Counter(self._codes(words).tolist()) for _, words in split]
        self.sizes = np.array([c.total() for c in counts], np.int64)
        self.pairs = np.array(sorted({pair for c in counts for pair in c}), np.int64)
        rows = sorted((int(np.searchsorted(self.pairs, pair)), t, n) for t, c in enumerate(counts) for pair, n in c.items())
        self.pair, self.template, self.times = np.array(rows, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(self.pair, np.arange(len(self.pairs) + 1))

    def _codes(self, words: list[str]) -> np.ndarray:
        number = np.array([self.words.get(w, -1) for w in words], np.int64)
        if len(number) == 1:
            return number * (len(self.words) + 1)
        return np.where((number[:-1] > 0) & (number[1:] > 0), number[:-1] * (len(self.words) + 1) + number[1:], -1)

    def _hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places whose code is in a template, and its number."""
        near = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        at = np.flatnonzero(self.pairs[near] == codes)
        return at, near[at]

    def search(self, text: str) -> list[tuple[str, float, str]]:
        """Passages that reach the coefficient: (licence, coefficient, passage)."""
        words = [w.lower() for w in WORD.findall(text)]
        if not words or not self.names:
            return []
        found = []
        for single in {False, bool(self.single.any())}:
            codes = self._codes(words) if not single else np.array([self.words.get(w, -1) for w in words]) * (len(self.words) + 1)
            at, pair = self._hits(codes)
            if not len(at):
                continue
            own, times = np.unique(pair, return_counts=True)
            many = self.first[own + 1] - self.first[own]
            rows = np.repeat(self.first[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
            common = np.bincount(self.template[rows], np.minimum(self.times[rows], np.repeat(times, many)), len(self.names))
            # A passage has at least as many bigrams as it has in common.
            enough = common * (2 - self.min_dice) >= self.min_dice * self.sizes - 1e-9
            for t in np.flatnonzero(enough & (self.single == single)).tolist():
                found += self._passages(t, at, pair, 1 - single)
        taken, out = np.zeros(len(words), bool), []
        # Of passages that overlap, the one furthest above the wanted coefficient, as a number of bigrams.
        spans: list[tuple[int, int]] = []
        found.sort(key=lambda f: f[3])
        found.sort(key=lambda f: (round(f[0], 6), f[1], self.names[f[2]]), reverse=True)
        for _, dice, t, start, end in found:
            if not taken[start:end].any():
                taken[start:end] = True
                spans = spans or [m.span() for m in WORD.finditer(text)]
                out.append((self.names[t], dice, text[spans[start][0] : spans[end - 1][1]]))
        return out

    def _passages(self, t: int, at: np.ndarray, pair: np.ndarray, more: int) -> list[tuple[float, float, int, int, int]]:
        """The best passage from each bigram of template ``t`` on: (surplus, coefficient, t, first word, end)."""
        rows = self.template == t
        times = np.zeros(len(self.pairs), np.int64)
        times[self.pair[rows]] = self.times[rows]
        own = times[pair] > 0
        at, pair, size = at[own], pair[own], int(self.sizes[t])
        # A bigram counts as often as the template has it: if the one that many before is outside.
        order = np.argsort(pair, kind="stable")
        place = np.arange(len(at)) - np.searchsorted(pair[order], pair[order])
        full = np.flatnonzero(place >= times[pair[order]])
        before = np.full(len(at), -1)
        before[order[full]] = at[order[full - times[pair[order[full]]]]]
        ends = np.searchsorted(at, at + size * (2 - self.min_dice) / self.min_dice + 1e-9)
        out = []
        for i, end in enumerate(ends.tolist()):
            if (end - i) * (2 - self.min_dice) < self.min_dice * size - 1e-9:
                continue
            common, both = np.cumsum(before[i:end] < at[i]), at[i:end] - at[i] + 1 + size
            surplus = 2 * common - self.min_dice * both
            k = int(surplus.argmax())
            if surplus[k] >= -1e-9:
                out.append((float(surplus[k]), float(2 * common[k] / both[k]), t, int(at[i]), int(at[i + k]) + 1 + more))
        return out


def scan_licenses(docs: DataFrame, templates: DataFrame, min_dice: float = MIN_DICE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of every text that match a licence with ``min_dice`` or more.

    Returns one row per document and distinct passage: doc_id, license, dice, passage.  A
    passage goes from its first word to its last.  Passages do not overlap: the one with the
    most bigrams in common beyond those needed counts, and of equally good templates the last
    licence by name.  Null and empty texts, and templates without words, match nothing;
    repeated documents give one row.
    """
    known = [tuple(r) for r in templates.where("license is not null and template is not null").select("license", "template").collect()]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(known, min_dice)
        for batch in batches:
            found = [(i, *f) for i, text in zip(batch["doc_id"], batch["text"]) for f in matcher.search(text)]
            yield pd.DataFrame(found, columns=["doc_id", "license", "dice", "passage"])

    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    kind = plain.schema["doc_id"].dataType.simpleString()
    return plain.mapInPandas(run, f"doc_id {kind}, license string, dice double, passage string").distinct()


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in the documents."""
    return scan_licenses(read_table(spark, tables_dir, DOCUMENTS), spark.createDataFrame(known_templates(), TEMPLATES))
