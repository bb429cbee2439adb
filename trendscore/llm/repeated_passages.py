"""Passages that repeat across documents, word for word or nearly, by collinear chaining.

Runs of a few words are seeds; of every window of neighbouring seeds the one with the
smallest hash is used, so equal passages use equal seeds.  Each seed is matched to its first
occurrence in the corpus only, so a passage in many documents costs one match per seed and
document.  Where the seeds of a repeated passage come from several places, whole runs of words
are matched to their own first occurrence as well, so the passage keeps one source.  The matches between a document and an earlier one are chained in the order of
both texts.  A chain gains by each match and loses by each word on the way to the next; a Fenwick
tree finds the best predecessor of every match.  From the matches of a chain, both texts are
aligned word by word as far as they agree, which gives the passages with small changes.  Where
they do not agree between two matches, a chain gives several passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendscore.llm.stored import stored
from trendscore.llm.tables import DOCUMENTS, unused_name
from trendscore.llm.words import ALNUM, blocks, find_words, shingles, string_buffers
from trendscore.sources.tables import read_table

# A text with every fifth word changed still has runs of four words.
SEED_WORDS = 4
SEED_WINDOW = 3
MIN_WORDS = 50
MIN_IDENTITY = 0.8
MATCH_GAIN = 6.0
GAP_COST = 0.25
# Changed words that alignment goes on over, beyond one for every four equal ones.
MISMATCHES = 8
# Words skipped in both texts at a change, fewest first.
SKIPS = sorted(((a, b) for a in range(6) for b in range(6) if a or b), key=lambda s: (max(s), abs(s[0] - s[1])))
LOOK_AHEAD = 7
# Pairs of documents with this many matches or fewer are first compared near these only.
FEW_MATCHES = 8
NEAR_WORDS = 16
PAIR = "doc_id long, source_id long, at array<long>, source_at array<long>"


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in blocks(batch.column(1)):
            words = find_words(data, offsets, ALNUM)
            rows, at, code = shingles(words, SEED_WORDS)
            if len(code) < 1:
                continue
            span = max(len(code) - SEED_WINDOW + 1, 1)
            least = np.lib.stride_tricks.sliding_window_view(code, min(SEED_WINDOW, len(code)))[:span].argmin(1) + np.arange(span)
            # Windows across two rows keep a few seeds more than needed, and none fewer.
            keep = np.zeros(len(code), bool)
            keep[least] = True
            edge = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            keep[edge] = True
            place = at - words.first[rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[keep] + row)), pa.array(place[keep].astype(np.int32)), pa.array(code[keep].view(np.int64))], ["doc_id", "at", "seed"])


def best_chains(ours: np.ndarray, theirs: np.ndarray) -> list[np.ndarray]:
    """Chains of matches (word in ours, word in theirs), each as indices in order.

    A match extends the chain that leaves it the most, if that is more than nothing.  With
    gap costs linear in both positions, that is a maximum over the matches before it in both
    texts of a value fixed per match: a prefix maximum, kept in a Fenwick tree.
    """
    order = np.lexsort((-theirs, ours))
    rank = np.unique(theirs, return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(0.0, -1)] * (int(rank.max()) + 1 if len(rank) else 1)
    score, before = np.zeros(len(ours)), np.full(len(ours), -1)
    for i in order.tolist():
        reach = GAP_COST * (int(ours[i]) + int(theirs[i]))
        best, k = (-np.inf, -1), int(rank[i]) - 1
        while k > 0:
            if tree[k][1] >= 0:
                best = max(best, tree[k])
            k -= k & -k
        if best[0] > reach:
            before[i] = best[1]
        score[i] = MATCH_GAIN + max(best[0] - reach, 0)
        value, k = (score[i] + reach, i), int(rank[i])
        while k < len(tree):
            if tree[k][1] < 0 or value > tree[k]:
                tree[k] = value
            k += k & -k
    used, chains = np.zeros(len(ours), bool), []
    for i in np.argsort(-score, kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = int(before[i])
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def _chain(min_words: int):
    """Chain the matches of one document after another, as sorted rows bring them.

    Rows without a source give the first words of runs to match as a whole, from ``at`` up to
    ``source_at``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = batch["doc_id"] == batch["doc_id"].iloc[-1]
            rest = batch[last]
            yield from (_chained(batch[~last]), _mixed(batch[~last], min_words))
        if rest is not None:
            yield from (_chained(rest), _mixed(rest, min_words))

    return run


def mixed_runs(at: np.ndarray, source: np.ndarray, source_at: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Ranges of first words of runs of ``size`` words that repeat by their seeds, but not from one place.

    Takes the seeds of one document that other documents have, in order.  Equal runs have equal
    seeds of equal origin, so all documents with such a run find it.
    """
    found = []
    edge = SEED_WINDOW - 1  # words at either end of a run that may have no seed of their own
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > SEED_WINDOW) + 1):
        if not len(part) or at[part[-1]] + SEED_WORDS + 2 * edge - at[part[0]] < size:
            continue
        start, end = max(int(at[part[0]]) - edge, 0), int(at[part[-1]]) + SEED_WORDS + edge - size + 1
        moved = (np.diff(source[part]) != 0) | (np.diff(at[part] - source_at[part]) != 0)
        cuts = np.flatnonzero(moved) + 1
        firsts, lasts = at[part[np.append(0, cuts)]], at[part[np.append(cuts - 1, len(part) - 1)]]
        whole = lasts + SEED_WORDS - firsts >= size
        for a, b in zip(firsts[whole].tolist(), (lasts[whole] + SEED_WORDS - size + 1).tolist()):
            if a > start:
                found.append((start, a))
            start = max(start, b)
        if end > start:
            found.append((start, end))
    return found


def _mixed(matches: pd.DataFrame, min_words: int) -> pd.DataFrame:
    docs, at, source, source_at = (matches[c].to_numpy(np.int64) for c in ("doc_id", "at", "source_id", "source_at"))
    edges = [0, *(np.flatnonzero(np.diff(docs)) + 1).tolist(), len(docs)]
    out = []
    for a, b in zip(edges, edges[1:]):
        if SEED_WINDOW * (b - a + 1) + SEED_WORDS >= min_words and (runs := mixed_runs(at[a:b], source[a:b], source_at[a:b], min_words)):
            out.append((docs[a], None, [r[0] for r in runs], [r[1] for r in runs]))
    return pd.DataFrame(out, columns=["doc_id", "source_id", "at", "source_at"]).astype({"source_id": "Int64"})


def _runs(size: int):
    """Hashes and last words of the runs of ``size`` words that start in the given ranges.

    By its last word, a run that an aligned passage has only begun is still aligned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for row, data, offsets in blocks(batch.column(3)):
                words = find_words(data, offsets, ALNUM)
                wanted = np.zeros(len(words.code), bool)
                for k in range(len(offsets) - 1):
                    own = wanted[words.first[k] : words.first[k + 1]]
                    for a, b in zip(starts[row + k], ends[row + k]):
                        own[a:b] = True
                rows, at, code = shingles(words, size)
                keep = wanted[at]
                rows, at, code = rows[keep], at[keep], code[keep]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + row)), pa.array(at - words.first[rows] + size - 1), pa.array(code.view(np.int64))], ["doc_id", "at", "run"])

    return run


def _chained(matches: pd.DataFrame) -> pd.DataFrame:
    out = []
    own = matches[matches["doc_id"] > matches["source_id"]]
    docs, sources, ours, theirs = (own[c].to_numpy(np.int64) for c in ("doc_id", "source_id", "at", "source_at"))
    order = np.lexsort((ours, sources, docs))
    docs, sources, ours, theirs = docs[order], sources[order], ours[order], theirs[order]
    new = np.flatnonzero((np.diff(docs) != 0) | (np.diff(sources) != 0)) + 1
    for a, b in zip([0, *new.tolist()], [*new.tolist(), len(docs)]):
        if b > a:
            order = a + (np.concatenate(best_chains(ours[a:b], theirs[a:b])) if b > a + 1 else np.zeros(1, np.int64))
            out.append((docs[a], sources[a], ours[order], theirs[order]))
    return pd.DataFrame(out, columns=["doc_id", "source_id", "at", "source_at"])


def equal_run(ours: np.ndarray, theirs: np.ndarray) -> int:
    """Number of equal words at the start of both."""
    most, done, step = min(len(ours), len(theirs)), 0, 16
    while done < most:
        differ = ours[done : min(done + step, most)] != theirs[done : min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), step * 4
    return most


def extend(ours: np.ndarray, theirs: np.ndarray) -> tuple[int, int, int, int]:
    """Walk both texts from their start while they agree, over changed words too.

    Returns the words walked in each, how many of them are equal, and how many words of
    ``ours`` the walk depends on.  The walk ends where equal words outweigh changed ones, one
    by four, the most.
    """
    i = j = equal = 0
    short, best = 0.0, (0, 0, 0)
    while True:
        run = equal_run(ours[i:], theirs[j:])
        i, j, equal, short = i + run, j + run, equal + run, short - run / 4
        if short <= 0:
            short, best = 0.0, (i, j, equal)
        next_ours, next_theirs = ours[i : i + LOOK_AHEAD].tolist(), theirs[j : j + LOOK_AHEAD].tolist()
        for a, b in SKIPS:  # changed, inserted or deleted words, with the next two equal
            if a + 1 < len(next_ours) and b + 1 < len(next_theirs) and next_ours[a : a + 2] == next_theirs[b : b + 2]:
                break
        else:
            return *best, i + LOOK_AHEAD
        x, y = i + a, j + b
        same = int((ours[i:x] == theirs[j:y]).sum()) if a == b else 0
        i, j, equal, short = x, y, equal + same, short + max(a, b) - same * 1.25
        if short > MISMATCHES:
            return *best, i + LOOK_AHEAD


def passages(ours: np.ndarray, theirs: np.ndarray, at: list[int], source_at: list[int]) -> list[tuple[int, int, float]]:
    """Passages around the matches of two texts: first word, end and identity in ``ours``."""
    spans, found = [], []
    for i, j in zip(at, source_at):
        if any(a <= i < b and x <= j < y for a, b, x, y in spans):
            continue
        back, source_back, before, _ = extend(ours[:i][::-1], theirs[:j][::-1])
        on, source_on, after, _ = extend(ours[i:], theirs[j:])
        spans.append((i - back, i + on, j - source_back, j + source_on))
        found.append((i - back, i + on, (before + after) / max(back + on, source_back + source_on, 1)))
    return found


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of each text around its matches, its first word, and whether text follows it."""
    known = words = None
    for batch in batches:
        docs, at, first, more, parts = batch.column(0).to_pylist(), batch.column(2).to_pylist(), [], [], []
        for row, doc in enumerate(docs):
            if doc != known:
                data, offsets = string_buffers(batch.column(4).slice(row, 1))
                data = data[offsets[0] : offsets[-1]].copy()
                known, words = doc, find_words(data, offsets - offsets[0], ALNUM)
            a, b = max(min(at[row]) - NEAR_WORDS, 0), min(max(at[row]) + NEAR_WORDS, len(words.code))
            first.append(a)
            more.append(b < len(words.code))
            parts.append(data[words.start[a] : words.end[b - 1]].tobytes().decode())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], pa.array(first, pa.int64()), pa.array(more, pa.bool_()), pa.array(parts, pa.string())],
            ["doc_id", "source_id", "at", "source_at", "first", "more", "part"])


def may_reach(part: np.ndarray, theirs: np.ndarray, at: int, source_at: int, before: bool, after: bool, min_words: int) -> bool:
    """Whether the passage around a match can have ``min_words`` words, given a part of ours.

    ``before`` and ``after`` tell whether our text goes on beyond the part.
    """
    back, _, _, seen = extend(part[:at][::-1], theirs[:source_at][::-1])
    if before and seen > at:
        return True
    on, _, _, seen = extend(part[at:], theirs[source_at:])
    return after and seen > len(part) - at or back + on >= min_words


def _promising(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = theirs = None
        for batch in batches:
            sources, at, source_at, first, more = (batch.column(k).to_pylist() for k in range(1, 6))
            keep = np.zeros(batch.num_rows, bool)
            for start, data, offsets in blocks(batch.column(6)):
                words = find_words(data, offsets, ALNUM)
                for row in range(start, start + len(offsets) - 1):
                    if sources[row] != known:
                        text, ends = string_buffers(batch.column(7).slice(row, 1))
                        known, theirs = sources[row], find_words(text[ends[0] : ends[-1]], ends - ends[0], ALNUM).code
                    part = words.code[words.first[row - start] : words.first[row - start + 1]]
                    keep[row] = any(may_reach(part, theirs, i - first[row], j, first[row] > 0, more[row], min_words) for i, j in zip(at[row], source_at[row]))
            yield pa.RecordBatch.from_arrays(batch.columns[:4], ["doc_id", "source_id", "at", "source_at"]).filter(pa.array(keep))

    return run


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "source_id", "start_byte", "end_byte", "words", "identity"]
    for batch in batches:
        docs, sources, at, source_at = (batch.column(k).to_pylist() for k in range(4))
        found = []
        for row in range(batch.num_rows):
            texts = [string_buffers(batch.column(k).slice(row, 1)) for k in (4, 5)]
            ours, theirs = (find_words(d[o[0] : o[-1]], o - o[0], ALNUM) for d, o in texts)
            for a, b, identity in passages(ours.code, theirs.code, at[row], source_at[row]):
                if b > a:
                    found.append((docs[row], sources[row], int(ours.start[a]), int(ours.end[b - 1]), b - a, identity))
        kinds = [pa.int64()] * 5 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], names)


def _with_origin(places: DataFrame, key: str) -> DataFrame:
    """The places (doc_id, at) whose key several documents have, with its first place."""
    in_key = Window.partitionBy(key)
    places = places.withColumn("origin", F.min(F.struct("doc_id", "at")).over(in_key)).withColumn("last", F.max("doc_id").over(in_key))
    return places.where("origin.doc_id < last").select("doc_id", F.col("origin.doc_id").alias("source_id"), "at", F.col("origin.at").alias("source_at"))


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document has as well.

    Returns doc_id, source_id, start_byte, end_byte (in the UTF-8 text), words and identity,
    the share of words in common.  Earlier means a smaller doc_id, a whole number taken as
    unique; the first document with a passage is its source and has no row for it.  A passage
    within a longer one, or equal to one of an earlier source, has no row of its own.  Words are
    ASCII letters and digits, regardless of case, and all other text beyond ASCII.  Null and
    short texts have no passages.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    seeds = plain.mapInArrow(_seeds, "doc_id long, at int, seed long")
    matches = _with_origin(seeds, "seed").repartition("doc_id").sortWithinPartitions("doc_id", "at")
    chained = stored(matches.mapInPandas(_chain(min_words), PAIR))
    chains = chained.where("source_id is not null")
    mixed = chained.where("source_id is null").join(plain, "doc_id").select("doc_id", "at", "source_at", "text")
    runs = _with_origin(mixed.mapInArrow(_runs(min_words), "doc_id long, at long, run long"), "run").where("doc_id > source_id")
    whole = runs.groupBy("doc_id", "source_id").agg(F.sort_array(F.collect_list(F.struct("at", "source_at"))).alias("places"))
    whole = whole.select("doc_id", "source_id", F.col("places.at").alias("at"), F.col("places.source_at").alias("source_at"))
    # Most pairs share a common phrase only, which the words next to it tell; their texts stay where they are.
    few = chains.where(F.size("at") <= FEW_MATCHES).join(plain, "doc_id").select("doc_id", "source_id", "at", "source_at", "text")
    near = few.mapInArrow(_near, PAIR + ", first long, more boolean, part string").join(plain.toDF("source_id", "theirs"), "source_id")
    near = near.select("doc_id", "source_id", "at", "source_at", "first", "more", "part", "theirs").mapInArrow(_promising(min_words), PAIR)
    # One after the other, so that the texts sent for both are never on disk together.
    pairs = stored(near).union(chains.where(F.size("at") > FEW_MATCHES)).union(stored(whole))
    both = pairs.join(plain.withColumnRenamed("text", "ours"), "doc_id").join(plain.toDF("source_id", "theirs"), "source_id")
    aligned = both.select("doc_id", "source_id", "at", "source_at", "ours", "theirs").mapInArrow(
        _align, "doc_id long, source_id long, start_byte long, end_byte long, words long, identity double")
    found = aligned.where((F.col("words") >= min_words) & (F.col("identity") >= MIN_IDENTITY))
    before = Window.partitionBy("doc_id").orderBy("start_byte", F.desc("end_byte"), "source_id", F.desc("identity")).rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("reached", F.max("end_byte").over(before))
    return found.where("reached is null or end_byte > reached").drop("reached")


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts without their spans of bytes, which are in order; null texts stay null."""
    cut = []
    for text, own in zip(texts, spans):
        if text is None or own is None:
            cut.append(None)
            continue
        raw, kept, at = text.encode(), [], 0
        for start, end in own:
            kept.append(raw[at : max(start, at)])
            at = max(at, end)
        cut.append(b"".join([*kept, raw[at:]]).decode())
    return pd.Series(cut, dtype=object)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of all documents but the first that has them.

    Documents of which less than a word is left go; null, empty and repeated rows stay as they
    are.  A column n_chars follows the text, and all other columns are kept.
    """
    spans, cut = unused_name(docs, "spans"), unused_name(docs, "cut")
    found = find_repeats(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.array("start_byte", "end_byte"))).alias(spans))
    out = docs.join(found, "doc_id", "left")
    # Only texts with a repeat are sent to Python.
    out = out.withColumn(cut, _without(F.when(F.col(spans).isNotNull(), F.col("text")), F.col(spans)))
    out = out.where(F.col(cut).isNull() | F.col(cut).rlike(r"[\p{L}\p{N}]"))
    changed = {"text": F.coalesce(cut, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col(cut).isNull(), F.col("n_chars")).otherwise(F.length(cut)).cast(docs.schema["n_chars"].dataType)
    return out.withColumns(changed).select(docs.columns)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the documents."""
    return find_repeats(read_table(spark, tables_dir, DOCUMENTS))
