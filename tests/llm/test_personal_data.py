"""Personal data: the written rules against plain patterns, and what the tagger learns.

All addresses and numbers are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest

from trendscore.llm import personal_data as pd
from trendscore.llm.char_tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def card(rng):
    """A random number with its check digit."""
    start = "".join(rng.choices("0123456789", k=15))
    return next(start + d for d in "0123456789" if pd.passes_luhn(start + d))


def made_up(rng):
    kind = rng.choice(pd.KINDS)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    if kind == "email":
        return kind, f"{rng.choice(['ann', 'bo.li'])}{number(2)}@mail{number(1)}.example.com"
    if kind == "ip":
        return kind, ".".join(str(rng.randint(0, 255)) for _ in range(4))
    return (kind, card(rng)) if kind == "card" else (kind, f"+{number(1)} ({number(3)}) 555-{number(4)}")


def words(rng, n):
    return " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(n))


def test_written_rules_match_like_plain_patterns():
    rng = random.Random(4)
    pieces = ["@", ".", "a", "b-c", "12", "255", "256", " ", "-", "+", "(", ")", "1.2.3.4", "x@y.z", "é", "_", "0007"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        want = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text)]
        assert [s[:3] for s in pd._matches(text)] == want
    assert pd.passes_luhn("4539578763621486") and not pd.passes_luhn("4539578763621487")
    assert pd.written_rules("1.2.3.256 1.2.3.0255 +1 234") == [pd.Span("ip", 10, 20)]


def test_best_tags_equal_a_search_over_all():
    tagger = Tagger(5, 3, hidden=4, seed=2)
    codes = np.random.default_rng(1).integers(0, 5, (6, 7))
    scores = tagger._scores(codes.T)[0]
    for row, got in enumerate(tagger.decode(codes)):
        total = lambda tags: sum(scores[t, row, tag] for t, tag in enumerate(tags)) + sum(tagger.weights["next"][a, b] for a, b in zip(tags, tags[1:]))
        assert total(got) == pytest.approx(max(map(total, itertools.product(range(3), repeat=7))), abs=1e-4)


def test_gradients_follow_the_loss():
    rng = np.random.default_rng(0)
    tagger = Tagger(6, 3, hidden=5)
    codes, tags = rng.integers(0, 6, (9, 4)), rng.integers(0, 3, (9, 4))
    _, gradients = tagger.loss(codes, tags)
    for name, weights in tagger.weights.items():
        place = np.unravel_index(np.abs(gradients[name]).argmax(), weights.shape)
        values = []
        for step in (0.01, -0.02):
            weights[place] += step
            values.append(tagger.loss(codes, tags)[0])
        weights[place] += 0.01
        assert (values[0] - values[1]) / 0.02 == pytest.approx(gradients[name][place], rel=0.01)


def test_reconciled_spans_have_the_greatest_total():
    text = "1.2.3.4 5.6.7.8"
    tags = np.zeros((3, pd.WINDOW), np.uint8)
    tags[0, 0], tags[0, 1:7] = 3, 4
    tags[1, 8], tags[1, 9:15] = 3, 4
    tags[2, 0], tags[2, 1:15] = 3, 4  # no address looks like this
    assert pd.reconcile(text, [0, 0, 0], tags, []) == [pd.Span("ip", 8, 15, True), pd.Span("ip", 0, 7, True)]
    assert pd.reconcile(text, [0, 0, 0], tags, [pd.Span("card", 6, 9)]) == []


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        text = words(rng, rng.randint(3, 12))
        for _ in range(rng.choice([0, 1, 1, 2])):
            text += f" {made_up(rng)[1]} {words(rng, 6)} {rng.choice(['', '12 of 90', '4711'])} {words(rng, 4)}"
        rows.append((i, text))
    return pd.learn(spark.createDataFrame(rows, "doc_id long, text string"))


def test_numbers_right_behind_others_are_learned(tagger):
    """The patterns read both numbers as one, which fails the number check."""
    rng = random.Random(99)
    found = 0
    for _ in range(200):
        before, number = words(rng, 5) + " 10.20.30.40 ", card(rng)
        spans = pd.find_in_texts([before + number + " " + words(rng, 5)], tagger)[0]
        assert spans[0][:1] == ("ip",)
        found += ("card", len(before), len(before) + 16) in [s[:3] for s in spans]
    assert found >= 160
    clean = [f"{words(rng, 9)} {rng.randint(1, 9999)} {words(rng, 9)} {rng.randint(1, 99)}." for _ in range(500)]
    assert not any(pd.find_in_texts(clean, tagger))


def test_odd_rows(spark, tagger):
    rows = [(1, None, "x"), (2, "", "x"), (3, "é a@b.cd", "x"), (3, "é a@b.cd", "x"), (4, "1" * 200_000, "x"), (5, "a@" * 50_000, "x"), (6, "w" * 300_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    for model in (None, tagger):
        got = sorted((r.doc_id, [tuple(s)[:3] for s in r.spans]) for r in pd.find_personal_data(docs, model).collect())
        assert got == [(1, []), (2, []), (3, [("email", 2, 8)]), (3, [("email", 2, 8)]), (4, []), (5, []), (6, [])]
    assert pd.learn(docs.limit(0)) is None and pd.learn(docs.where("doc_id = 4")) is None
