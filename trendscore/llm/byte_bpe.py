"""Byte-level BPE encoding by backtracking over longest matches, and decoding.

A sequence of tokens is what merging would give exactly if every two neighbours are:
if merging the bytes of the two gives the two again.  So instead of merging, a pre-token
is covered from the left with the longest vocabulary entry at each place, found in one
pass of an Aho-Corasick automaton over its bytes (as Latin-1 characters).  An entry that
doesn't fit its left neighbour gives way to the next shorter one; if none fits, the left
neighbour does.  Places that lead nowhere are marked, so the work stays linear.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendscore.llm.pretokens import read_file, split, tokenizer_file
from trendscore.llm.tables import DOCUMENTS
from trendscore.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ROWS_AT_ONCE = 256
# Pre-tokens and pairs of tokens that a task remembers before it starts afresh.
REMEMBERED = 400_000


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbours, lowest rank first: the definition of BPE, for short pieces."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, len(ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank > len(ranks):
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


class ByteBpe(dict):
    """Encoded pre-tokens, as packed ids, by pre-token."""

    def __init__(self, rank_file: bytes):
        import ahocorasick

        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.size_of = {rank: len(token) for token, rank in self.ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.bytes_of}
        self.sizes = np.array([self.size_of.get(rank, 0) for rank in range(max(self.size_of) + 1)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.laid_out = np.frombuffer(b"".join(self.bytes_of[rank] for rank in sorted(self.bytes_of)), np.uint8)
        self.automaton = ahocorasick.Automaton()
        self.reachable = {t for t, rank in self.ranks.items() if merge(t, self.ranks) == [rank]}
        for token in self.reachable:
            self.automaton.add_word(token.decode("latin-1"), self.ranks[token])
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int] = {}

    def fit(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbours as they are."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > REMEMBERED:
                self.fits.clear()
            known = merge(self.bytes_of[left] + self.bytes_of[right], self.ranks) == [left, right]
            self.fits[left, right] = known
        return known

    def next_shorter(self, token: int) -> int:
        """The longest entry that begins this one, or -1."""
        known = self.shorter.get(token)
        if known is None:
            own = self.bytes_of[token]
            known = next((self.ranks[own[:n]] for n in range(len(own) - 1, 0, -1) if own[:n] in self.reachable), -1)
            self.shorter[token] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size_of, fits = self.size_of, self.fits
        longest = [-1] * len(piece)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end - size_of[token] + 1] = token  # ends only grow, so the longest stays
        open_at = bytearray(b"\x01") * (len(piece) + 1)
        tokens: list[int] = []
        at, token, left = 0, longest[0], -1
        while at < len(piece):
            while token >= 0:
                end = at + size_of[token]
                if open_at[end] and (left < 0 or (fits.get((left, token)) or self.fit(left, token))):
                    break
                token = self.next_shorter(token)
            if token >= 0:
                tokens.append(token)
                at, left = end, token
                token = longest[at] if at < len(piece) else -1
            else:
                open_at[at] = 0
                token = tokens.pop()
                at -= size_of[token]
                left = tokens[-1] if tokens else -1
        return tokens

    def __missing__(self, piece: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        packed = self[piece] = b"".join([self.packed[t] for t in self.encode_piece(piece.encode())])
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, split(text)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes of every token, gathered from the vocabulary laid end to end."""
        ids = np.frombuffer(packed, "<u4")
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[ids] - (ends - sizes), sizes)
        return self.laid_out[shift + np.arange(len(shift))].tobytes()


@lru_cache(maxsize=1)
def byte_bpe(rank_file: bytes) -> ByteBpe:
    """The encoder that a worker process keeps between tasks."""
    return ByteBpe(rank_file)


def _map_column(df: DataFrame, source: str, into: str, rank_path: str, method: str, empty: str | bytes) -> DataFrame:
    vocabulary = df.sparkSession.sparkContext.broadcast(read_file(rank_path))
    kept = df.drop(into)
    at = kept.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = getattr(byte_bpe(vocabulary.value), method)
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS_AT_ONCE):
                own = batch.slice(row, ROWS_AT_ONCE)
                out = [convert(x or empty) for x in own.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(out, pa.binary())], [*own.schema.names, into])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(into, T.BinaryType())]))


def encode(docs: DataFrame, rank_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, packed as little-endian 32-bit integers.

    Null and empty texts give no ids.  Every row is kept, repeated ones too; an existing
    column named ``into`` is replaced.  The rank file's content travels with the job.
    """
    return _map_column(docs, text, into, rank_path, "encode", "")


def decode(docs: DataFrame, rank_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that packed token ids stand for; null ids give no bytes."""
    return _map_column(docs, ids, into, rank_path, "decode", b"")


def document_tokens(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Digests of the token ids of every document, and of the text decoded from them."""
    path = rank_path or tokenizer_file(VOCABULARY)
    encoded = encode(read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text"), path).drop("text")
    return decode(encoded, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
