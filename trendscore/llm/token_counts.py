"""Token counts of documents without building their token ids.

Byte-level BPE merges within pre-tokens only, so a text has as many tokens as its
pre-tokens have.  Each task keeps a table of the distinct pre-tokens that it has met with
their counts, has the tokenizer count each of them once, and joins the table to the
pre-token frequencies of every document.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendscore.llm.pretokens import read_file, split, tokenizer_file
from trendscore.llm.tables import DOCUMENTS
from trendscore.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
OVER_LIMIT = 512
# Rows split at a time, and pre-tokens that a task remembers before it starts afresh.
ROWS_AT_ONCE = 256
REMEMBERED = 400_000


class PieceCounts(dict):
    """Token counts by pre-token, for one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def learn(self, pieces: set[str]) -> None:
        """Count the tokens of pre-tokens not met before."""
        if len(self) > REMEMBERED:
            self.clear()
        new = list(pieces.difference(self))
        if new:
            words = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False).word_ids
            found = Counter(words)
            self.update((piece, found[k]) for k, piece in enumerate(new))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string inside a text is one token."""
        totals, frequencies = [], []
        for text in texts:
            parts = self.added.split(text) if self.added else [text]
            totals.append(len(parts) - 1)
            frequencies.append(Counter(split(parts[0])) if len(parts) == 1 else sum((Counter(split(p)) for p in parts), Counter()))
        self.learn(set().union(*frequencies))
        # learn() may have forgotten earlier pieces, but never those of these texts.
        return [n + sum(times * self[piece] for piece, times in own.items()) for n, own in zip(totals, frequencies)]


@lru_cache(maxsize=1)
def piece_counts(tokenizer_json: str) -> PieceCounts:
    """The table that a worker process keeps between tasks."""
    return PieceCounts(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text.

    Null and empty texts have 0 tokens.  Every row is kept, repeated ones too; an existing
    column named ``into`` is replaced.  ``tokenizer_path`` is a byte-level BPE file of the
    tokenizers library; its content travels with the job, so executors need not see it.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_path).decode())
    kept = docs.drop(into)
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(model.value)
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS_AT_ONCE):
                own = batch.slice(row, ROWS_AT_ONCE)
                n = counts.count([t or "" for t in own.column(at).to_pylist()])
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(n, pa.int64())], [*own.schema.names, into])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(into, T.LongType())]))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_path or tokenizer_file(VOCABULARY))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > OVER_LIMIT).alias("over_limit"))
