"""Repeated passages: planted ones are found with their limits, fresh text is left alone."""

import random

import numpy as np

from trendscore.llm import repeated_passages as rp

_rng = random.Random(8)


def fresh(n):
    return [f"w{_rng.randrange(10**9)}" for _ in range(n)]


def changed(words, every):
    return [w if i % every != every // 2 else f"c{_rng.randrange(10**9)}" for i, w in enumerate(words)]


def test_planted_passages(spark):
    passage, other = fresh(120), fresh(55)
    plain = {i: fresh(_rng.choice([3, 40, 300])) for i in range(20)}
    docs = {**plain, 30: fresh(80) + passage + fresh(20), 31: fresh(10) + changed(passage, 25) + fresh(60), 32: passage, 33: passage + fresh(5) + other, 34: other + fresh(400)}
    rows = [(i, " ".join(w), "x") for i, w in docs.items()] + [(50, None, None), (51, "", None), (52, "é " * 3000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source_id string").repartition(4)
    found = {}
    for r in rp.find_repeats(frame).collect():
        text = dict((i, t) for i, t, _ in rows)[r.doc_id].encode()[r.start_byte : r.end_byte].decode()
        found.setdefault(r.doc_id, []).append((r.source_id, r.words, text))
    assert set(found) == {31, 32, 33, 34}
    assert found[32] == [(30, 120, " ".join(passage))] and found[33] == [(30, 120, " ".join(passage))]
    assert found[34] == [(33, 55, " ".join(other))]
    assert found[31][0][0] == 30 and 118 <= found[31][0][1] <= 121

    kept = {r.doc_id: r.text for r in rp.drop_repeats(frame).collect()}
    assert set(kept) == {i for i, _, _ in rows} - {32}
    assert all(kept[i] == " ".join(plain[i]) for i in plain) and kept[33].split() == docs[33][120:]
    assert rp.find_repeats(frame.limit(0)).count() == 0


def test_passages_with_other_text_between(spark):
    first, second = fresh(100), fresh(100)
    docs = [(k, " ".join(first + fresh(gap) + second)) for k, gap in ((1, 80), (2, 80), (3, 30))]
    got = {(r.doc_id, r.source_id, r.words) for r in rp.find_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {(2, 1, 100), (3, 1, 100)}
    kept = {r.doc_id: len(r.text.split()) for r in rp.drop_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert kept == {1: 280, 2: 80, 3: 30}


def test_passages_with_many_changed_words(spark):
    docs, n = [], 0
    for every in (5, 8, 10):
        for size in (60, 100):
            for _ in range(20):
                passage = fresh(size)
                docs += [(n, " ".join(fresh(30) + passage + fresh(30))), (n + 1, " ".join(fresh(9) + changed(passage, every) + fresh(50)))]
                n += 2
    found = {(r.doc_id, r.source_id) for r in rp.find_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found <= {(k + 1, k) for k in range(0, n, 2)}
    for k in range(0, n, 40):
        assert sum(k <= doc < k + 40 for doc, _ in found) >= 18


def test_passage_whose_halves_come_from_earlier_documents(spark):
    passage = fresh(60)
    docs = [fresh(20) + passage[:32] + fresh(20), fresh(9) + passage[27:] + fresh(20), fresh(30) + passage + fresh(7), passage + fresh(40), fresh(3) + passage]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    assert {(r.doc_id, r.source_id, r.words) for r in rp.find_repeats(frame).collect()} == {(3, 2, 60), (4, 2, 60)}


def test_a_part_of_a_text_never_rules_out_a_passage():
    rng = np.random.default_rng(3)
    ruled_out = 0
    for trial in range(300):
        theirs = rng.integers(0, 10**6, 200)
        ours = np.where(rng.random(200) < rng.choice([0.05, 0.2, 0.95]), rng.integers(0, 10**6, 200), theirs)
        at = int(rng.integers(0, 197))
        ours[at : at + 4] = theirs[at : at + 4]
        a, b = max(at - rp.NEAR_WORDS, 0), min(at + rp.NEAR_WORDS, 200)
        (start, end, _), = rp.passages(ours, theirs, [at], [at])
        possible = rp.may_reach(ours[a:b], theirs, at - a, at, a > 0, b < 200, 50)
        assert possible or end - start < 50
        ruled_out += not possible
    assert ruled_out > 50


def chain_score(ours, theirs, chain):
    steps = list(zip(chain, chain[1:]))
    assert all(ours[i] < ours[j] and theirs[i] < theirs[j] for i, j in steps)
    return rp.MATCH_GAIN * len(chain) - sum(rp.GAP_COST * int(ours[j] - ours[i] + theirs[j] - theirs[i]) for i, j in steps)


def best_score(ours, theirs):
    """The best chain by trying all predecessors of every match."""
    score = {}
    for i in np.argsort(ours, kind="stable").tolist():
        before = [j for j in score if ours[j] < ours[i] and theirs[j] < theirs[i]]
        score[i] = rp.MATCH_GAIN + max([0, *(score[j] - rp.GAP_COST * int(ours[i] - ours[j] + theirs[i] - theirs[j]) for j in before)])
    return max(score.values())


def test_chains_are_best_and_use_every_match_once():
    rng = np.random.default_rng(1)
    for _ in range(60):
        n = int(rng.integers(1, 30))
        ours, theirs = rng.integers(0, 80, n), rng.integers(0, 80, n)
        chains = rp.best_chains(ours, theirs)
        assert sorted(np.concatenate(chains).tolist()) == list(range(n))
        assert chain_score(ours, theirs, chains[0].tolist()) == best_score(ours, theirs)
