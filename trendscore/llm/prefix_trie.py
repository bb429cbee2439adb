"""The prefix trie of conversations: which of them begin alike, and how far.

Every distinct beginning of a conversation is a node, and its ending turn is the node's text:
turn number ``depth`` of conversation ``conv_id``.  Training on the trie instead of the
conversations processes each shared turn once.

The trie is kept compact, as a z-fast trie.  A node stands for all depths down to the next
branch or end, and is found by a hash of its handle: the prefix whose length, of all on the
node's edge, the highest power of two divides.  A conversation finds the node where it leaves
the trie by fat binary search, in about log2(turns) look-ups, and is inserted there.  In the
end, edges are expanded to one row per depth.

On Spark, turns travel as digests, never as text, and equal conversations are merged first.
Those that leave a small common trie, the crown, at the same place with the same turn form a
complete subtree, built by itself.  Whenever such a group is large, a batch of its
conversations joins the crown, which splits the group; so no task holds more than
``max(SMALL_GROUP, conversations / MAX_GROUPS)`` of them, however many share their first turns,
and the crown gets at most ``MAX_GROUPS * BATCH`` conversations at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendscore.llm.stored import stored
from trendscore.sources.tables import broadcast_if_small

WIDTH = 16  # bytes of a digest
SMALL_GROUP = 1024
MAX_GROUPS = 16384
BATCH = 8

# Ids are joined to texts of about this many characters before they are hashed.
PIECE_CHARS = 1 << 20
# The start of a text that orders turns of equal number and role.
TIE_CHARS = 16


class Subtree(NamedTuple):
    """What hangs below one place: conversations, the smallest id, childless nodes, saved
    characters and children.  A conversation that ends there has none of the last three."""

    n_convs: int
    conv_id: object
    n_leaves: int = 0
    saved: int = 0
    n_children: int = 0


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compact trie of paths below depth ``base``, which all share their first ``base`` turns.

    A path holds one digest for each prefix, so equal digests mean equal prefixes.
    """

    def __init__(self, base: int = 0):
        self.base = base
        self.paths: list[bytes] = [b""]
        self.chars: list[list[int]] = [[]]
        self.depths = [base]
        self.parents = [-1]
        self.below: list[list[Subtree]] = [[]]
        self.handles: dict[bytes, int] = {}
        self.edges: dict[bytes, int] = {}

    @staticmethod
    def prefix(path: bytes, depth: int) -> bytes:
        return path[(depth - 1) * WIDTH : depth * WIDTH]

    def _agreement(self, node: int, path: bytes, depth: int) -> int:
        """The last depth at which ``path`` and the node agree, if they do at ``depth``."""
        end = min(self.depths[node], len(path) // WIDTH)
        while depth < end:
            middle = (depth + end + 1) // 2
            if self.prefix(path, middle) == self.prefix(self.paths[node], middle):
                depth = middle
            else:
                end = middle - 1
        return depth

    def exit(self, path: bytes) -> tuple[int, int]:
        """The node at or above which ``path`` leaves the trie, and the depth where it does."""
        node, low, high = 0, self.base, len(path) // WIDTH
        length = high
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(self.prefix(path, depth))
            if found is None:
                high = depth - 1
                continue
            end = self.depths[found]
            if end > length or self.prefix(path, end) != self.prefix(self.paths[found], end):
                return found, self._agreement(found, path, depth)
            node, low = found, end
        if low < length and (child := self.edges.get(self.prefix(path, low + 1))) is not None:
            return child, self._agreement(child, path, low + 1)
        return node, low

    def _link(self, node: int, parent: int) -> None:
        """Hang a node below its parent and enter its edge and handle."""
        path, top = self.paths[node], self.depths[parent]
        self.parents[node] = parent
        self.edges[self.prefix(path, top + 1)] = node
        self.handles[self.prefix(path, fattest(top, self.depths[node]))] = node

    def _add(self, path: bytes, chars: list[int], depth: int) -> int:
        self.paths.append(path)
        self.chars.append(chars)
        self.depths.append(depth)
        self.parents.append(-1)
        self.below.append([])
        return len(self.paths) - 1

    def insert(self, path: bytes, chars: list[int], below: Subtree | None = None) -> None:
        """Insert a path, given the characters of each of its turns, and what hangs at its end."""
        node, depth = self.exit(path)
        if depth < self.depths[node]:
            middle = self._add(self.paths[node], self.chars[node], depth)
            self._link(middle, self.parents[node])
            self._link(node, middle)
            node = middle
        if depth < len(path) // WIDTH:
            leaf = self._add(path, chars, len(path) // WIDTH)
            self._link(leaf, node)
            node = leaf
        if below:
            self.below[node].append(below)

    def totals(self) -> list[Subtree]:
        """What hangs below every node, itself included; ``saved`` also covers its edge."""
        totals: list[Subtree] = [Subtree(0, None)] * len(self.paths)
        below = [list(own) for own in self.below]
        for node in sorted(range(len(self.paths)), key=self.depths.__getitem__, reverse=True):
            own, parent = below[node], self.parents[node]
            n_convs = sum(s.n_convs for s in own)
            n_children = sum(s.n_children for s in own)
            edge = self.chars[node][self.depths[parent] : self.depths[node]] if parent >= 0 else []
            totals[node] = Subtree(
                n_convs,
                min((s.conv_id for s in own), default=None),
                sum(s.n_leaves for s in own) if n_children else 1,
                sum(s.saved for s in own) + (n_convs - 1) * sum(edge),
                n_children,
            )
            if parent >= 0:
                below[parent].append(totals[node]._replace(n_children=1))
        return totals

    def expand(self) -> Iterator[tuple]:
        """(prefix, parent's prefix, depth, conv_id, parent_conv_id, n_convs, n_children,
        n_leaves, saved) for every depth of every edge; a parent at ``base`` has no known id."""
        totals = self.totals()
        for node, parent in enumerate(self.parents):
            if parent < 0:
                continue
            below, path, top = totals[node], self.paths[node], self.depths[parent]
            saved, above = below.saved, totals[parent].conv_id if parent else None
            for depth in range(top + 1, self.depths[node] + 1):
                children = below.n_children if depth == self.depths[node] else 1
                yield (
                    self.prefix(path, depth), self.prefix(path, depth - 1) if depth > 1 else b"", depth,
                    below.conv_id, above, below.n_convs, children, below.n_leaves, saved,
                )
                saved -= (below.n_convs - 1) * self.chars[node][depth - 1]
                above = below.conv_id


def turn_codes(turns: DataFrame) -> DataFrame:
    """(conv_id, codes): the turns of every conversation in order, as digests with lengths.

    Rows are ordered by turn, null first; those of equal number by role and the first
    characters of the text.  Null roles and texts count as empty.  Rows without a conv_id
    belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    row = F.struct(
        F.col("turn"), role.alias("role"), F.substring(text, 1, TIE_CHARS).alias("head"),
        code.alias("code"), F.char_length(text).alias("chars"),
    )
    return (
        turns.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .select("conv_id", F.transform("rows", lambda r: F.struct(r.code.alias("code"), r.chars.alias("chars"))).alias("codes"))
    )


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _rows_to_rows(df: DataFrame, schema: str, work: Callable[[Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """``df.mapInArrow`` with plain tuples in and out."""
    fields = _arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        kept: list[tuple] = []
        for row in work(rows):
            kept.append(row)
            if len(kept) == 1 << 13:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*kept), fields)], schema=fields)
                kept = []
        if kept:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*kept), fields)], schema=fields)

    return df.mapInArrow(run, schema)


def _paths(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, codes in rows:
        path, last = [], b""
        for turn in codes:
            last = hashlib.blake2b(last + turn["code"], digest_size=WIDTH).digest()
            path.append(last)
        yield conv_id, last, b"".join(path), [turn["chars"] for turn in codes]


def _crown(distinct: DataFrame, small_group: int) -> ZFastTrie:
    """The common trie off which no group of conversations is large."""
    crown = ZFastTrie()
    limit = max(small_group, distinct.count() // MAX_GROUPS)
    while True:
        off = _placed(distinct.select("path"), crown, "path binary").where("group is not null")
        # At most MAX_GROUPS groups are above the limit.
        large = off.groupBy("group").count().where(F.col("count") > limit).select("group")
        order = Window.partitionBy("group").orderBy(F.xxhash64("path"), "path")
        chosen = off.join(F.broadcast(large), "group").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BATCH)
        paths = [row.path for row in chosen.select("path").collect()]
        if not paths:
            return crown
        for path in paths:
            crown.insert(bytes(path), [])


def _placed(rows: DataFrame, crown: ZFastTrie, schema: str) -> DataFrame:
    """``rows``, which begin with a path, with the ``base`` depth at which it leaves the crown
    and, as ``group``, its first prefix off it; null if it ends on the crown."""
    shared = rows.sparkSession.sparkContext.broadcast(crown)

    def place(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            _, base = shared.value.exit(row[0])
            yield *row, base, ZFastTrie.prefix(row[0], base + 1) or None

    return _rows_to_rows(rows, f"{schema}, base int, `group` binary", place)


class PrefixTrie(NamedTuple):
    """``nodes``: (node, parent, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens), one row per distinct beginning, from the root with no turns.
    ``ends``: (node, conv_id), the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def build(conversations: DataFrame, small_group: int = SMALL_GROUP) -> PrefixTrie:
    """The prefix trie of conversations given as (conv_id, codes), as ``turn_codes`` makes them.

    ``conv_id`` of a node is the smallest among the conversations that begin with it, n_convs
    their number, n_leaves the childless nodes at or below it, and saved_tokens the characters
    that they repeat there.  Conversations without turns end at the root.  Without
    conversations there are no nodes.
    """
    key = conversations.schema["conv_id"].dataType.simpleString()
    paths = stored(_rows_to_rows(
        conversations.select("conv_id", "codes"), f"conv_id {key}, node binary, path binary, chars array<int>", _paths
    ))
    distinct = stored(paths.groupBy("path", "chars").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")))
    crown = _crown(distinct, small_group)
    placed = _placed(distinct, crown, f"path binary, chars array<int>, n long, conv_id {key}")

    columns = (
        f"node binary, parent binary, depth int, conv_id {key}, parent_conv_id {key}, "
        "n_convs long, n_children long, n_leaves long, saved_tokens long"
    )

    def grow(rows: Iterator[tuple]) -> Iterator[tuple]:
        """The nodes of complete subtrees; a subtree's first one also tells the way to it."""
        for _, group in groupby(rows, key=lambda row: row[5]):
            trie = None
            for path, chars, n, conv_id, base, _ in group:
                trie = trie or ZFastTrie(base)
                trie.insert(path, chars, Subtree(n, conv_id))
            for row in trie.expand():
                top = row[2] == base + 1
                yield *row, path[: base * WIDTH] if top else None, chars[:base] if top else None

    off = placed.where("group is not null")
    grown = stored(_rows_to_rows(
        off.repartition("group").sortWithinPartitions("group"), f"{columns}, path binary, chars array<int>", grow
    ))

    def finish(rows: Iterator[tuple]) -> Iterator[tuple]:
        trie = ZFastTrie()
        for path, chars, *below in rows:
            trie.insert(path, chars, Subtree(*below))
        root = trie.totals()[0]
        if root.n_convs:
            yield b"", None, 0, root.conv_id, None, root.n_convs, root.n_children, root.n_leaves, root.saved
        for row in trie.expand():
            yield *row[:4], root.conv_id if row[2] == 1 else row[4], *row[5:]

    # One row for each place of the crown, whose size is bounded.
    hung = grown.where("path is not null").groupBy("path", "chars").agg(
        F.sum("n_convs"), F.min("conv_id"), F.sum("n_leaves"), F.sum("saved_tokens"), F.count(F.lit(1))
    )
    ended = placed.where("group is null").select("path", "chars", "n", "conv_id", *[F.lit(0).cast("long")] * 3)
    top = stored(_rows_to_rows(hung.union(ended).coalesce(1), columns, finish))

    parents = broadcast_if_small(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("crown_conv_id")))
    lower = grown.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("crown_conv_id", "parent_conv_id"))
    return PrefixTrie(top.unionByName(lower.select(top.columns)), paths.select("node", "conv_id"))


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending, comma-joined ids that end at each node.

    Ids are sorted and joined over all tasks; only the joined pieces of a node meet in one,
    and are hashed as they stream by.
    """
    key = ends.schema["conv_id"].dataType.simpleString()

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, group in groupby(rows, key=lambda row: row[0]):
            first, ids, chars = None, [], 0
            for _, conv_id in group:
                first = conv_id if first is None else first
                ids.append(str(conv_id))
                chars += len(ids[-1])
                if chars >= PIECE_CHARS:
                    yield node, first, ",".join(ids)
                    first, ids, chars = None, [], 0
            if ids:
                yield node, first, ",".join(ids)

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, pieces in groupby(rows, key=lambda row: row[0]):
            sha = hashlib.sha256(next(pieces)[2].encode())
            for _, _, text in pieces:
                sha.update(b"," + text.encode())
            yield node, sha.hexdigest()

    ordered = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = _rows_to_rows(ordered, f"node binary, first {key}, ids string", join)
    return _rows_to_rows(
        pieces.repartition("node").sortWithinPartitions("node", "first"), "node binary, ends_sha256 string", digest
    )


def trie_report(conversations: DataFrame, small_group: int = SMALL_GROUP) -> DataFrame:
    """The nodes of the trie, each with a digest of the conversations that end at it."""
    trie = build(conversations, small_group)
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return trie.nodes.join(end_digests(trie.ends), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )
