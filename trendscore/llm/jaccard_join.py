"""Documents linked by the Jaccard similarity of their word shingles, by parity sketches.

A sketch has one bit for every possible shingle hash; each shingle flips its bit.  So the
Hamming distance of two sketches is at most the number of shingles that only one of the sets
has, and that number is bounded for sets similar enough to link.  A part of such a wide, sparse
sketch is kept as the XOR of a hash of every bit that is set in it: equal parts give equal
values, and others hardly ever do.  Sets are taken in bands of like size.  A
band's sketches are cut into more parts than linked sets can differ in, so linked sets agree
in some part: they meet in a join on parts.

Empty parts agree by chance, and parts with nothing but a widespread passage agree in too many
sets.  Linked sets agree in several parts, so each set leaves out the empty and then the most
common ones as long as some other part must agree as well; no link is lost.  Equal sets count once.  In each group of sets that agree in a part,
members are compared with one pivot and their neighbour first; only members that this leaves
in different components are compared further, by single shingles in place of parts, so groups
of copies cost no pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendscore.llm.components import connected_components
from trendscore.llm.stored import stored
from trendscore.llm.tables import DOCUMENTS
from trendscore.llm.words import SPACED, blocks, find_words, mix, shingles
from trendscore.sources.tables import read_table

SHINGLE_WORDS = 5
# Sets link if 5 * common >= 4 * all shingles, a similarity of 0.8.
_BAND_EDGES = [1]
while _BAND_EDGES[-1] < 1 << 40:
    _BAND_EDGES.append(max(_BAND_EDGES[-1] + 1, _BAND_EDGES[-1] * 3 // 2))
BAND_EDGES = np.array(_BAND_EDGES)
PIVOT_ROUNDS = 2
# Sets meet by single shingles per pair of size classes, each reaching 5 % above its smallest size.
SIZE_STEP = 1.05


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: first row, set offsets, and the distinct shingle hashes, sorted."""
    for row, data, offsets in blocks(column):
        rows, _, code = shingles(find_words(data, offsets, SPACED), SHINGLE_WORDS, whole_if_short=True)
        # Row and hash in one number, for one plain sort; a block's row takes 12 bits, the hash 52.
        both = np.sort((rows.astype(np.uint64) << np.uint64(52)) | (code >> np.uint64(12)))
        both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
        yield row, np.searchsorted(both >> np.uint64(52), np.arange(len(offsets))), both << np.uint64(12)


def set_ids(bounds: np.ndarray, code: np.ndarray) -> np.ndarray:
    """A hash of each whole set; equal sets have equal ids, and empty sets have 0."""
    sums = np.append(np.uint64(0), np.cumsum(mix(code ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64))
    size = np.diff(bounds).astype(np.uint64)
    return np.where(size > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + size), np.uint64(0)).view(np.int64)


def sketch_parts(bounds: np.ndarray, code: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set, key, spare) of the sketch parts by which sets meet those of a band.

    ``spare`` is how many parts with shingles, at least, a linked set agrees in.

    ``offset`` 0 takes the band of each set's own size; 1 takes the band below, for the sets
    that can link with some set in it.
    """
    size = np.diff(bounds)
    band = np.searchsorted(BAND_EDGES, size, "right") - 1 - offset
    smallest = (4 * size + 4) // 5
    joins = (size > 0) & (band >= 0) & (smallest < BAND_EDGES[np.maximum(band, 0) + 1])
    top = BAND_EDGES[np.maximum(band, 0) + 1] - 1  # size of the largest smaller set
    parts = 3 * top // 5 + 2
    own = np.repeat(np.arange(len(size)), size)
    keep = joins[own]
    own, code = own[keep], code[keep]
    part = ((code >> np.uint64(32)) * parts[own].astype(np.uint64)) >> np.uint64(32)
    if not len(own):
        return own, code.view(np.int64), own
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (part[1:] != part[:-1])
    at = np.flatnonzero(new)
    word = np.bitwise_xor.reduceat(mix(code), at)
    own, part = own[at], part[at]
    own, part, word = own[word != 0], part[word != 0], word[word != 0]
    # Linked sets differ in at most a quarter of the smaller one, and 2/9 of the larger.
    differ = np.where(offset, np.minimum(2 * size // 9, top // 4), size // 4)
    vacant = parts - np.bincount(own, minlength=len(size))
    spare = parts - differ - vacant
    needed = np.flatnonzero(joins & (spare < 1))
    if len(needed):  # too many empty parts to leave them out
        every = np.repeat(needed, parts[needed])
        index = np.arange(len(every)) - np.repeat(np.cumsum(parts[needed]) - parts[needed], parts[needed])
        taken = set(zip(own.tolist(), part.tolist()))
        free = np.array([pair not in taken for pair in zip(every.tolist(), index.tolist())], bool)
        own, part = np.append(own, every[free]), np.append(part, index[free].astype(np.uint64))
        word = np.append(word, np.zeros(free.sum(), np.uint64))
    key = mix(mix(word) + mix(part * np.uint64(64) + band[own].astype(np.uint64)))
    key = key.view(np.int64)
    # Linked sets agree in ``spare`` parts or more.  If every set leaves out its largest keys,
    # as many as half of that, the smallest keys that two linked sets share stay in both.
    unused = np.maximum(spare, 0) // 2
    order = np.lexsort((key, own))
    own, key = own[order], key[order]
    after = np.cumsum(np.bincount(own, minlength=len(size)))[own] - np.arange(len(own))
    keep = after > unused[own]
    return own[keep], key[keep], (spare - unused)[own[keep]]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, bounds, code in shingle_sets(batch.column(1)):
            ids, size = set_ids(bounds, code), np.diff(bounds)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(ids)), pa.array(ids), pa.array(size)], ["doc_id", "set_id", "n_shingles"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()  # equal sets of a task count once
    for batch in batches:
        for _, bounds, code in shingle_sets(batch.column(0)):
            ids = set_ids(bounds, code)
            fresh = np.array([i not in seen and not seen.add(i) for i in ids.tolist()], bool)
            for offset in (0, 1):
                own, key, spare = sketch_parts(bounds, code, offset)
                new = fresh[own]
                own, key, spare = own[new], key[new], spare[new]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids[own]), pa.array(spare * 2 + offset)], ["key", "set_id", "spare"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, bounds, code in shingle_sets(batch.column(1)):
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(code.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), sets], ["set_id", "shingles"])


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that link, by their exact intersection."""
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    sets = texts.join(wanted, "set_id").select("set_id", "text").mapInArrow(_sets, "set_id long, shingles array<long>")
    both = pairs.join(sets.toDF("a", "ours"), "a").join(sets.toDF("b", "theirs"), "b")
    common = F.size(F.array_intersect("ours", "theirs"))
    return both.where(100 * common >= 80 * (F.size("ours") + F.size("theirs") - common)).select("a", "b")


def _rarest(met: DataFrame, one_set: list[str], needed: Column) -> DataFrame:
    """The rows (key, set) without each set's most common keys, and with the set's ``weight``.

    Linked sets share ``needed`` keys or more.  So a set that shares fewer with others has no
    link and goes; any other leaves out its most common keys, one fewer than ``needed``, and
    the rarest key that two linked sets share stays in both.  ``weight`` is larger for sets
    that have more in common with more others.
    """
    of_set = Window.partitionBy(*one_set)
    met = met.withColumn("agree", F.count("set_id").over(Window.partitionBy("key")))
    met = met.withColumn("shared", F.count("key").over(of_set)).withColumn("weight", F.sum("agree").over(of_set))
    met = met.withColumn("place", F.row_number().over(of_set.orderBy(F.desc("agree"), "key")))
    return met.where((F.col("shared") >= needed) & (F.col("place") >= needed))


def _between_components(met: DataFrame) -> DataFrame:
    """The rows whose key occurs in more than one component."""
    in_key = Window.partitionBy("key")
    met = met.withColumn("least", F.min("component").over(in_key)).withColumn("most", F.max("component").over(in_key))
    return met.where("least < most").drop("least", "most")


def _by_size(rows: DataFrame) -> DataFrame:
    """The rows (key, set) of ``_rarest`` for every class of sizes that a linked set can have.

    9 * common >= 4 * (own size + their size), so sets of like size share more than 4/5 and
    leave out more of their common keys.  ``place`` numbers a set's keys from the most common
    one; at the rarest key of a linked pair it is at least the number in common in both sets.
    """
    size, step = F.col("size"), math.log(SIZE_STEP)
    class_of = lambda n, slack=0.0: F.floor(F.log(n) / step + slack).cast("int")
    rows = rows.withColumn("own_class", class_of(size))
    rows = rows.withColumn("their_class", F.explode(F.sequence(class_of(size * 0.8, -1e-6), class_of(size * 1.25, 1e-6))))
    smallest = F.greatest(F.pow(F.lit(SIZE_STEP), F.col("their_class")), size * 0.8)
    common = F.ceil(4 * (size + smallest) / 9 - 1e-6)
    return rows.where((F.col("shared") >= common) & (F.col("place") >= common))


def _pairs_apart(rows: DataFrame) -> DataFrame:
    """Pairs of sets (set_id, other) of different components that meet in a key and can link."""
    place = ["key", "own_class", "their_class"]
    turned = ["key", "their_class", "own_class"]
    # What the sets of a component can share at this key, beyond what their own size asks for.
    rows = rows.withColumn("reach", 9 * F.col("place") - 4 * F.col("size"))
    mixed = rows.groupBy(*place, "component").agg(F.max("reach").alias("reach"), F.min("size").alias("size"))
    theirs = ["their_component", "their_reach", "their_size"]
    can_link = "component < their_component and reach >= 4 * their_size and their_reach >= 4 * size"
    apart = mixed.join(mixed.toDF(*turned, *theirs), place).where(can_link).select(*place, "component", "their_component")
    one = rows.select(*place, "component", "set_id", "reach", "size")
    other = one.toDF(*turned, "their_component", "other", "their_reach", "their_size")
    return apart.join(one, [*place, "component"]).join(other, [*place, "their_component"]).where(can_link).select("set_id", "other")


def link_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents connected by links: doc_id, n_shingles, component_id, n_copies.

    Two documents link if their sets of distinct five-word shingles have a Jaccard similarity
    of at least 0.8.  Words lie between white space, with A-Z lower-cased; a text of fewer
    words is one shingle.  ``component_id`` is the smallest doc_id reachable by links and
    ``n_copies`` the number of documents with an equal set.  Texts without words, null ones
    too, link with nothing.  ``doc_id`` is a whole number and taken as unique.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = stored(plain.mapInArrow(_describe, "doc_id long, set_id long, n_shingles long"))
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("n_copies"))
    in_key = Window.partitionBy("key")
    keys = plain.select("text").mapInArrow(_keys, "key long, set_id long, spare long")
    met = keys.withColumn("least", F.min("set_id").over(in_key)).withColumn("most", F.max("set_id").over(in_key))
    met = met.where("least < most").select("key", "set_id", "spare").distinct()
    # A linked set agrees in ``spare`` parts; the last bit of ``spare`` tells a set's bands apart.
    met = stored(_rarest(met, ["set_id", "spare"], F.floor(F.col("spare") / 2)).select("key", "set_id", "weight"))
    # One text of each set that met another; all later comparisons read only these.
    first = sets.join(met.select("set_id").distinct(), "set_id").select("set_id", F.col("first").alias("doc_id"))
    texts = stored(plain.join(first, "doc_id").select("set_id", "text"))

    links = tried = None
    for turn in range(PIVOT_ROUNDS + 1):
        groups = met.withColumn("component", F.col("set_id"))
        if links is not None:
            known = connected_components(links).toDF("set_id", "known")
            groups = groups.join(known, "set_id", "left").select("key", "set_id", "weight", F.coalesce("known", "component").alias("component"))
            # Groups within one component have nothing left to find, in later turns either.
            groups = stored(_between_components(groups))
            if groups.isEmpty():
                break
            met = groups.select("key", "set_id", "weight")
        if turn < PIVOT_ROUNDS:
            # First the set with most in common with all others: near copies are nearest to it.
            by_turn = in_key.orderBy(F.xxhash64("set_id", F.lit(turn)) if turn else F.desc("weight"), "set_id")
            pivot = F.first(F.struct("set_id", "component")).over(by_turn)
            last = F.lag(F.struct("set_id", "component")).over(by_turn)
            near = groups.select("set_id", "component", F.array(pivot, last).alias("others"))
            near = near.select("set_id", "component", F.explode("others").alias("other"))
            pairs = near.where("other is not null and other.component != component").select("set_id", F.col("other.set_id").alias("other"))
        else:
            # All that is left: sets of different components, now by single shingles.  Linked sets
            # have at least 4/5 of either one's in common.
            left = texts.join(groups.select("set_id", "component").distinct(), "set_id")
            single = left.select("set_id", "text").mapInArrow(_sets, "set_id long, shingles array<long>")
            single = single.select("set_id", F.size("shingles").alias("size"), F.explode("shingles").alias("key"))
            single = _between_components(single.join(left.select("set_id", "component"), "set_id"))
            pairs = _pairs_apart(stored(_by_size(_rarest(single, ["set_id"], F.ceil(F.col("size") * 4 / 5)))))
        pairs = pairs.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        if links is not None and pairs.isEmpty():
            continue
        tried = pairs if tried is None else tried.union(pairs)
        found = stored(_verified(pairs, texts))
        links = found if links is None else links.union(found)

    grouped = connected_components(links).toDF("set_id", "component")
    members = sets.join(grouped, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = members.join(smallest, "component").select("set_id", "component_id", "n_copies")
    out = described.join(by_set, "set_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return link_similar(read_table(spark, tables_dir, DOCUMENTS))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one of smallest id, of each group."""
    others = link_similar(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
