"""Periodic runs against a direct search over all stretches of short texts."""

import hashlib
import random

import numpy as np

from trendscore.llm import periodic_runs as pr


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[: len(words) - q])


def direct_runs(words):
    """Every stretch that keeps its smallest period and cannot grow, found by trying all."""
    runs = []
    n = len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and smallest_period(words[start:end]) == period:
                runs.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Random words of a small vocabulary with repeated phrases put in."""
    words = []
    for _ in range(rng.randint(0, 6)):
        phrase = [rng.choice("abcdefg") for _ in range(rng.randint(1, 14))]
        words += phrase * rng.choice([1, 1, 2, 4, 5, 9]) + phrase[: rng.randint(0, len(phrase))]
        words += [rng.choice("ab") for _ in range(rng.randint(0, 8))]
    return words


def test_transform_multiplies_exactly():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, pr.PRIME, (2, 3, 16), dtype=np.uint64)
    got = pr.restore(pr.transform(a) * pr.transform(b) % pr.PRIME)
    for row in range(3):
        for k in range(16):
            assert int(got[row, k]) == sum(int(a[row, i]) * int(b[row, (k - i) % 16]) for i in range(16)) % pr.PRIME


def test_runs_equal_a_direct_search(spark):
    rng = random.Random(11)
    texts = [made_up_words(rng) for _ in range(600)] + [["a"] * 700 + ["b"] * 5, list("abcabcabcabc") * 40 + ["x"] + ["a", "b"] * 90]
    docs = spark.createDataFrame([(i, " \t".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    for row in pr.find_runs(docs).collect():
        words = texts[row.doc_id]
        want = direct_runs(words)
        assert [tuple(r) for r in row.runs] == want
        dropped = {i for s, n, q in want for i in range(s + q, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_and_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n ", "x"), (4, "é é é é é é E a b a b a b a b", "x"), (4, "a " * 6, "x"), (5, "word " * 120_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(pr.run_report(docs).collect(), key=lambda r: (r.doc_id, -r.n_runs))
    empty = hashlib.sha256(b"").hexdigest()
    assert all(tuple(r)[1:] == (0, None, None, None, None, empty, empty) for r in got[:3])
    assert tuple(got[3])[:6] == (4, 2, 0, 6, 1, 6000)
    assert got[3].runs_sha256 == hashlib.sha256(b"0,6,1\n7,8,2\n").hexdigest()
    assert got[3].collapsed_sha256 == hashlib.sha256("é E a b".encode()).hexdigest()
    assert tuple(got[4])[:6] == (4, 1, 0, 6, 1, 6000)
    assert tuple(got[5])[:6] == (5, 1, 0, 120_000, 1, 120_000_000)
    assert pr.run_report(docs.limit(0)).count() == 0
