"""Redelivered copies, and compaction of what the streams wrote."""

import datetime as dt
import random

import numpy as np
import pytest
from compare import as_multiset

from trendscore.session import new_work_dir
from trendscore.sources import tables as tb
from trendscore.sources.messages import MESSAGE_SCHEMA, file_message_stream
from trendscore.streaming import ingest as si
from trendscore.streaming import runs
from trendscore.streaming.redelivery import add_to_intervals


def test_intervals_remember_every_number():
    rng = random.Random(2)
    starts = ends = np.zeros(0, np.int64)
    seen = set()
    for _ in range(300):
        numbers = [rng.randint(0, 200) for _ in range(rng.randint(0, 9))]
        first, starts, ends = add_to_intervals(starts, ends, np.array(numbers, np.int64))
        assert [n for n, new in zip(numbers, first) if new] == [n for i, n in enumerate(numbers) if n not in seen and n not in numbers[:i]]
        seen |= set(numbers)
        assert {n for a, b in zip(starts, ends) for n in range(a, b + 1)} == seen
        assert (starts[1:] > ends[:-1] + 1).all()


def test_late_copy_adds_nothing_after_a_restart(spark):
    work = new_work_dir(spark, "test-copies")
    rows = [(i, i % 3, dt.datetime(2019, 1, 1), None if i == 5 else f"v{i}") for i in range(40)]
    for batch in (rows[:25], rows[10:30] + rows[10:30], rows[:1] + rows[30:]):
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landed")
        stream = file_message_stream(spark, f"{work}/landed")
        si.dedupe_messages(stream, f"{work}/out", f"{work}/cp", available_now=True).wait()
    assert as_multiset(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/out").collect()) == as_multiset(rows)


def test_compacted_table_keeps_rows_and_takes_new_ones(spark, small_tables, monkeypatch):
    work = new_work_dir(spark, "test-compaction")
    dictionary = tb.read_table(spark, small_tables, tb.SEARCH_DICTIONARY)
    messages = tb.read_table(spark, small_tables, tb.SEARCH_MESSAGES)
    table = runs.hot_word_table(spark, f"{work}/words")

    def ingest(part):
        messages.where(f"msg_offset % 20 = {part}").coalesce(1).write.mode("append").parquet(f"{work}/landed")
        stream = file_message_stream(spark, f"{work}/landed", 1)
        si.ingest_hot_words(stream, dictionary, f"{work}/words", f"{work}/bad", f"{work}/cp", available_now=True).wait()
        return as_multiset(runs.read_hot_words(spark, f"{work}/words").collect())

    ingest(0)
    rows = ingest(1)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        table.compact()
    read = lambda: as_multiset(table.read().select(*si.HOT_WORD_COLUMNS).collect())
    assert read() == rows
    assert table.compact() > 0 and table.compact() == 0
    assert read() == rows
    assert {r.files for r in table.partitions().collect()} == {1}
    rows = ingest(2)
    assert read() == rows
    assert table.compact() > 0 and read() == rows


def test_compaction_reads_only_files_it_merges(spark, monkeypatch):
    work = new_work_dir(spark, "test-crowded")
    path = f"{work}/it's a 100% table"
    table = runs.StreamedTable(spark, path, "n int, kind string", ["kind"])
    rows = [(1, "a b%:/'"), (1, "a b%:/'"), (None, "a b%:/'"), (2, None), (3, None), (4, "once"), (5, "once")]
    for part in (rows[:1], rows[1:4], rows[4:]):
        spark.createDataFrame(part, "n int, kind string").coalesce(1).write.mode("append").partitionBy("kind").parquet(path)
    files = table.files().checkpoint()
    late = [(6, None), (7, "once")]
    spark.createDataFrame(late, "n int, kind string").coalesce(1).write.mode("append").partitionBy("kind").parquet(path)

    merged, replace = [], table._replace
    monkeypatch.setattr(table, "_replace", lambda old, moved, run: (merged.extend(moved.collect()), replace(old, moved, run)))
    monkeypatch.setattr(table, "files", lambda: pytest.fail("the table was searched again"))
    assert table.compact(files=files) == 4
    assert as_multiset((r.n, r.kind) for r in merged) == as_multiset(rows[:5])
    monkeypatch.undo()
    assert as_multiset(table.read().collect()) == as_multiset(rows + late)
    assert {r.kind: (r.files, r.rows) for r in table.partitions().collect()} == {"a b%:/'": (1, 3), None: (2, 3), "once": (2, 3)}
    assert table.compact() == 4 and table.compact() == 0
    assert as_multiset(table.read().collect()) == as_multiset(rows + late)
