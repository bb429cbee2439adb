"""The conversation trie against a dictionary of all beginnings.  The turns are made up for the test."""

import hashlib
import random

import pytest

from trendscore.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def direct(conversations):
    """All nodes of (conv_id, [(role, text), ...]), from the members of every beginning."""
    members, ends = {}, {}
    for conv_id, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows = []
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(conversations):
    return [(c, i, role, text, "x") for c, turns in conversations for i, (role, text) in enumerate(turns)]


def made_up(rng, n):
    """Conversations over few different turns, so that many share their beginnings."""
    out = []
    for c in range(n):
        start = [("user", "hello")] * (rng.random() < 0.6)
        out.append((c, start + [(rng.choice(["user", "bot"]), rng.choice(["", "a", "bé", "ccc"])) for _ in range(rng.choice([1, 2, 3, 5, 19]))]))
    return out


@pytest.mark.parametrize("group", [pt.SMALL_GROUP, 5])
def test_nodes_equal_all_distinct_beginnings(spark, group, monkeypatch):
    monkeypatch.setattr(pt, "PIECE_CHARS", 7)
    conversations = made_up(random.Random(5), 400)
    conversations += [(400 + i, [("user", "hello"), ("bot", "ccc")]) for i in range(60)]
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA)
    got = pt.trie_report(pt.turn_codes(turns), group).collect()
    assert sorted(map(tuple, got), key=str) == direct(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "b"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "a"), (2, 3, "", "b"), (3, 1, "r", "x" * 100_000)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = pt.trie_report(pt.turn_codes(turns)).collect()
    want = [(1, [("", "b"), ("user", ""), ("user", "")]), (2, [("", "b")]), (3, [("r", "x" * 100_000)])]
    assert sorted(map(tuple, got), key=str) == direct(want)
    assert pt.trie_report(pt.turn_codes(turns.limit(0))).count() == 0
    none = pt.turn_codes(turns).selectExpr("conv_id", "slice(codes, 1, 0) codes")
    assert [tuple(r)[:7] for r in pt.trie_report(none).collect()] == [(1, 0, None, 3, 0, 1, 0)]


def test_fat_binary_search_finds_every_exit():
    rng = random.Random(9)
    trie, known = pt.ZFastTrie(), []
    for _ in range(800):
        turns, path = [], b""
        for _ in range(rng.choice([0, 1, 2, 4, 9, 33, 70])):
            turns.append(rng.choice("ab") if rng.random() < 0.2 else "a")
            path += hashlib.md5("".join(turns).encode()).digest()
        shared = max((next((i for i, (a, b) in enumerate(zip(turns, k)) if a != b), min(len(turns), len(k))) for k in known), default=0)
        assert trie.exit(path)[1] == shared
        trie.insert(path, [1] * len(turns))
        known.append(turns)
