"""Near-duplicate groups against comparing every pair of documents."""

import random
import re

import numpy as np
import pyarrow as pa

from trendscore.llm import jaccard_join as jj
from trendscore.llm.components import connected_components


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups(docs):
    sets = {i: shingle_set(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(3))
    common = [word() for _ in range(12)]
    docs = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "A b c d e\x0b", "x y z"]
    for size in [5, 6, 9, 14, 20, 33, 50, 90, 160, 400] * 3:
        base = [word() for _ in range(size)] + common * (size % 3 == 0)
        docs.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, size // 30, size // 22):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            docs.append(rng.choice([" ", "\n", "\t "]).join(copy[rng.choice([0, 0, 1]) :]))
    rng.shuffle(docs)
    return [(3 * i, t) for i, t in enumerate(docs)]


def test_groups_equal_all_pairs(spark, monkeypatch):
    docs = corpus()
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, key string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jj.link_similar(frame).collect()}
    assert got == groups(docs)


def test_link_that_both_pivot_rounds_leave_apart(spark, monkeypatch):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base), " ".join(base[1:])] + [" ".join(f"t{k}x{i}" for i in range(60)) for k in range(300)]
    (_, bounds, code), = jj.shingle_sets(pa.array(texts))
    ids = jj.set_ids(bounds, code).tolist()
    frame = spark.createDataFrame(list(enumerate(ids)), "k int, set_id long")
    order = {r.k: (r.set_id, r.turn) for r in frame.selectExpr("k", "set_id", "xxhash64(set_id, 1) turn").collect()}
    low, high = zip(*(sorted((order[0][n], order[1][n])) for n in (0, 1)))
    first = next(k for k in range(2, 302) if all(order[k][n] < low[n] for n in (0, 1)))
    between = next(k for k in range(2, 302) if all(low[n] < order[k][n] < high[n] for n in (0, 1)))
    chosen = [0, 1, first, between]
    met = spark.createDataFrame([(0, ids[k], 1) for k in chosen], "key long, set_id long, weight long")
    rarest = jj._rarest
    monkeypatch.setattr(jj, "_rarest", lambda rows, one_set, needed: rarest(rows, one_set, needed) if one_set == ["set_id"] else met)
    docs = spark.createDataFrame([(k, texts[k]) for k in chosen], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jj.link_similar(docs).collect()} == {0: 0, 1: 0, first: first, between: between}


def test_no_linked_pair_misses_all_parts():
    texts = [t for _, t in corpus() if t] + [" ".join(map(str, range(k, k + n))) for n in (7, 30, 200, 3000) for k in (0, n // 12, n // 40)]
    (_, bounds, code), = jj.shingle_sets(pa.array(texts))
    keys = [set() for _ in texts]
    for offset in (0, 1):
        for own, key, _ in zip(*map(np.ndarray.tolist, jj.sketch_parts(bounds, code, offset))):
            keys[own].add(key)
    sets = [set(code[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    assert len(linked) > 100 and all(keys[i] & keys[j] for i, j in linked)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(50, 60)] + [(3, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 7: 7, **{k: 7 for k in range(50, 60)}}


def test_keeps_one_of_each_group(spark):
    docs = spark.createDataFrame([(4, "a b c", "x"), (2, "A b  c", "y"), (9, None, None)], "doc_id long, text string, component_id string")
    assert sorted(r.doc_id for r in jj.drop_near_duplicates(docs).collect()) == [2, 9]
    assert jj.link_similar(docs.limit(0)).count() == 0
