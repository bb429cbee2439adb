"""Periodic runs: stretches of text that repeat the same few words four times or more.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are the same) of at
least ``max(6, 4 * q)`` words that no neighbouring word extends.  Runs are found by block
convolution.  At every scale, a power of two, the words are cut into blocks, and the squared
differences between a block and all places of the window behind it are summed at once by an
exact number-theoretic transform.  A sum of zero is an occurrence; its distance is a possible
period, from which the run is extended word by word.  A block with a word that does not come
again soon enough has no occurrence and is left out.

Texts are taken in batches of bounded size, so memory does not depend on the table; one text
is always handled whole.  Every run of at least four periods holds a whole block of its
period's scale together with the next occurrence, so none is lost.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4

# A prime with roots of unity for all transforms of up to 2^23 values, and its generator.
PRIME = 998244353
GENERATOR = 3

# Characters whose words are searched together, and values transformed at a time.
BATCH_CHARS = 1 << 18
BATCH_VALUES = 1 << 20

words_of = re.compile("[^ \t-\r]+").findall


@lru_cache(maxsize=None)
def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(half, np.uint64)
    for i in range(1, half):
        powers[i] = int(powers[i - 1]) * root % PRIME
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of every row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) * _roots(half, False) % PRIME], 2)
        half //= 2
    return rows.reshape(len(rows), -1)


def restore(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME], 2)
        half *= 2
    return rows.reshape(len(rows), -1) * np.uint64(pow(size, -1, PRIME)) % PRIME


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) of all places in each row's window at which its block stands.

    Differences are summed modulo a prime, so a sum that is a multiple of it would pass as
    well; callers compare the words of what they are given.
    """
    size, reach = blocks.shape[1], windows.shape[1]
    places = reach - size + 1
    values = np.zeros((2, len(blocks), 2 * size), np.uint64)
    values[0, :, :size] = blocks[:, ::-1]
    values[1, :, :reach] = windows
    squares = values * values % PRIME
    products = restore(transform(values[0]) * transform(values[1]) % PRIME)[:, size - 1 : size - 1 + places]
    sums = np.zeros((len(blocks), reach + 1), np.uint64)
    np.cumsum(squares[1, :, :reach], axis=1, out=sums[:, 1:])
    both = squares[0].sum(axis=1)[:, None] + sums[:, size:] - sums[:, :places]
    return np.nonzero(both % PRIME == 2 * products % PRIME)


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of ``a`` and ``b`` are the same."""
    done, step = 0, 64
    while done < len(a):
        differ = np.flatnonzero(a[done : done + step] != b[done : done + step])
        if differ.size:
            return done + int(differ[0])
        done += step
        step *= 2
    return len(a)


def _distance_to_next(codes: np.ndarray) -> np.ndarray:
    """For every word, how far on the same word comes again; beyond the end if it does not."""
    ahead = np.full(len(codes), len(codes))
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    ahead[order[:-1][same]] = np.diff(order)[same]
    return ahead


def runs_of(codes: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs as (start, end, period), for words given as numbers below the prime.

    ``longest`` is the length of the longest stretch that a run can fill, if known.
    """
    n = len(codes)
    longest = n if longest is None else longest
    found: dict[tuple[int, int], int] = {}
    run_end, run_period = np.zeros(n, np.int64), np.ones(n, np.int64)
    reach, size = _distance_to_next(codes), 1
    while True:
        size *= 2
        low, high = (2 * size + 1) // 3, (4 * size - 2) // 3
        if MIN_PERIODS * low > longest:
            return sorted((start, end, period) for (start, end), period in found.items())
        reach = np.append(reach, n) if len(reach) % 2 else reach
        reach = reach.reshape(-1, 2).max(axis=1)
        starts = np.flatnonzero(reach <= high) * size
        starts = starts[starts + size + low <= n]
        starts = starts[run_end[starts] < np.minimum(starts + size + high, n)]
        padded = np.append(codes, np.zeros(size + high, codes.dtype))
        rows = max(1, BATCH_VALUES // (2 * size))
        for part in [starts[i : i + rows] for i in range(0, len(starts), rows)]:
            blocks = padded[part[:, None] + np.arange(size)]
            row, place = occurrences(blocks, padded[part[:, None] + np.arange(low, size + high)])
            order = np.argsort(place, kind="stable")
            at, period = part[row[order]], low + place[order]
            while True:
                # An occurrence inside a known run, whole periods away, tells nothing new.
                new = (at + size + period > run_end[at]) | (period % run_period[at] != 0)
                at, period = at[new], period[new]
                if not len(at):
                    break
                first, q = int(at[0]), int(period[0])
                end = first + q + _agree(codes[first : n - q], codes[first + q :])
                start = first - _agree(codes[:first][::-1], codes[q : first + q][::-1])
                if end - start >= max(MIN_WORDS, MIN_PERIODS * q) and (start, end) not in found:
                    found[start, end] = q
                    further = start + np.flatnonzero(run_end[start:end] < end)
                    run_end[further], run_period[further] = end, q
                other = (period != q) | (at < start) | (at + q >= end)
                other[0] = False
                at, period = at[other], period[other]


def _batches(texts: list[str | None]) -> Iterator[list[list[str]]]:
    batch, chars = [], 0
    for text in texts:
        batch.append(words_of(text or ""))
        chars += len(text or "")
        if chars >= BATCH_CHARS:
            yield batch
            batch, chars = [], 0
    yield batch


def _search(texts: list[str | None]) -> Iterator[tuple[list[dict], str]]:
    """Each text's runs, and its words without repeated periods."""
    for documents in _batches(texts):
        # A number of its own behind every text keeps runs from crossing over.
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        codes: list[int] = []
        first = []
        for place, words in enumerate(documents):
            first.append(len(codes))
            codes.extend(map(numbers.__getitem__, words))
            codes.append(PRIME - 1 - place)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in documents]
        longest = max(map(len, documents), default=0)
        all_runs = runs_of(np.array(codes, np.int64), longest) if codes else []
        owners = np.searchsorted(first, [start for start, _, _ in all_runs], "right") - 1
        for owner, (start, end, period) in zip(owners.tolist(), all_runs):
            runs[owner].append((start - first[owner], end - start, period))
        for words, own in zip(documents, runs):
            if own:
                keep = np.ones(len(words), bool)
                for start, length, period in own:
                    keep[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            yield sorted(own, key=lambda run: (run[0], run[2])), " ".join(words)


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, runs, collapsed) for every row of ``docs``.

    ``runs`` lists (start, length, period) by start, then period, in words from 0.
    ``collapsed`` is the text with only the first period of every run, its words joined by
    one space.  Null and empty texts have no words, no runs and an empty collapsed text.
    Repeated rows are reported each time, and other columns of ``docs`` play no part.
    """
    fields = docs.select(key).schema[0]
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_search(batch.column(1).to_pylist()))
            runs = [[dict(zip(("start", "length", "period"), r)) for r in own] for own, _ in found]
            yield pa.record_batch(
                [batch.column(0), pa.array(runs, pa.list_(run)), pa.array([c for _, c in found], pa.string())],
                [fields.name, "runs", "collapsed"],
            )

    schema = f"`{fields.name}` {fields.dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(key, text).mapInArrow(search, schema)


def strongest(runs: Column) -> Column:
    """The run with most periods (ties: smallest start, then period); null without a run."""
    return F.reduce(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the strongest one, and digests of all runs
    and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (
        find_runs(docs)
        .withColumn("best", strongest(F.col("runs")))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
