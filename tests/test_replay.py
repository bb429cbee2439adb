"""Taking in searches that were rejected for an epoch time, against a plain reading of them."""

import json

import pytest
from bruteforce import dictionary, norm_ts, records, search_verdict, tokens
from compare import as_multiset

from trendscore.sources import tables as tb
from trendscore.streaming import runs
from trendscore.streaming.compaction import StreamedTable
from trendscore.streaming.replay import replay_epoch_times


def expected(tables):
    """The word rows of all replayed records, and the reasons of the records that stay."""
    words, longest = dictionary(tables)
    rows, stay = [], {}
    for r in records(tables, "search_messages"):
        reason = search_verdict(r["value"])[0]
        search = json.loads(r["value"]) if reason == "bad_time" else {}
        time = norm_ts(search.get("time"))
        if time is None:
            if reason:
                stay[r["msg_offset"]] = reason
            continue
        query = search.get("query")
        found = [t for _, t in tokens(query, words, longest)] if isinstance(query, str) else []
        rows += [(time, t, f"{time:%Y}", f"{time:%m}", f"{time:%d}") for t in found if len(t) > 1]
    return rows, stay


class Stopped(Exception):
    pass


def test_replay_stopped_at_every_step(spark, small_tables, monkeypatch):
    work = runs._ingested_hot_words(spark, small_tables)
    words, rejects = runs.hot_word_table(spark, f"{work}/words"), runs.search_reject_table(spark, f"{work}/rejects")
    known = tb.read_table(spark, small_tables, tb.SEARCH_DICTIONARY)
    before = [tuple(r) for r in words.read().collect()]
    added, stay = expected(small_tables)
    assert added and stay

    def stop(*_):
        raise Stopped

    for step in ("append", "remove"):
        with monkeypatch.context() as patch:
            patch.setattr(StreamedTable, step, stop)
            with pytest.raises(Stopped):
                replay_epoch_times(words, rejects, known)
    words.compact()
    for _ in range(2):
        run = replay_epoch_times(words, rejects, known)
        assert as_multiset(words.read().collect()) == as_multiset(before + added)
        assert {r.msg_offset: r.reason for r in rejects.read().collect()} == stay
        assert words.added(run).count() == 0


def test_replayed_rows(spark, small_tables):
    assert as_multiset(runs.replay_rejected_searches(spark, small_tables).collect()) == as_multiset(expected(small_tables)[0])
