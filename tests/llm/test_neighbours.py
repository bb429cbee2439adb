"""Approximate neighbours against exact ones."""

import numpy as np

from trendscore.llm import neighbours as nn


def exact(base, query, own, k=5):
    score = base["v"] @ query / (np.linalg.norm(base["v"], axis=1) * np.linalg.norm(query))
    ranked = sorted((-s, i) for s, i in zip(score.tolist(), base["id"].tolist()) if i != own)
    return [i for _, i in ranked[:k]]


def test_recall_and_exact_scores(spark, data_dir):
    vectors = spark.read.parquet(str(data_dir / "sf0.1" / "embeddings.parquet"))
    rows = vectors.collect()
    base = {"id": np.array([r.vec_id for r in rows]), "v": np.array([r.embedding for r in rows], np.float64)}
    got = nn.nearest_embeddings(spark, str(data_dir / "sf0.1")).toPandas()
    found = wanted = 0
    for query, own in got.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        vector = base["v"][base["id"] == query][0]
        best = exact(base, vector, query)
        found, wanted = found + len(set(best) & set(own["vec_id"])), wanted + 5
        for vec_id, score in zip(own["vec_id"], own["score"]):
            other = base["v"][base["id"] == vec_id][0]
            assert abs(score - other @ vector / np.linalg.norm(other) / np.linalg.norm(vector)) < 1e-12
    assert got["query_id"].nunique() == sum(r.vec_id % 50 == 0 for r in rows)
    assert found / wanted >= 0.9


def test_recall_with_any_number_of_rotations():
    rng = np.random.default_rng(5)
    near = rng.normal(size=(2, 100, 64))
    query = near[0] / np.linalg.norm(near[0], axis=1)[:, None]
    side = near[1] - (near[1] * query).sum(1)[:, None] * query
    other = 0.5 * query + 0.75**0.5 * side / np.linalg.norm(side, axis=1)[:, None]
    for chained in (1, 2, 3):
        tables, probes = nn.effort(chained)
        met = np.zeros(len(query), bool)
        for table in range(tables):
            met |= (nn.codes(query, table, chained, probes) == nn.codes(other, table, chained, 1)).any(1)
        assert met.mean() >= 0.9


def test_recall_with_two_rotations(spark, data_dir, monkeypatch):
    monkeypatch.setattr(nn, "CODE_ROWS", 0.1)  # as few as a table of many million vectors has
    test_recall_and_exact_scores(spark, data_dir)


def test_odd_vectors_copies_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(100 + i, v) for i, v in enumerate(odd)] + [(i, [1.0, 1.0]) for i in range(20)] + [(30, [2.0, 2.1]), (30, [2.0, 2.1]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, query string")
    got = {}
    for r in nn.search(vectors, vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {30: [0, 1, 2, 3, 4], **{i: [k for k in range(6) if k != i][:5] for i in range(20)}}
    assert nn.search(vectors.limit(0), vectors).count() == nn.search(vectors, vectors.limit(0)).count() == 0


def test_codes_of_queries_are_not_broadcast(spark):
    rng = np.random.default_rng(7)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(rng.normal(size=(300, 8)).tolist())], "vec_id long, embedding array<double>")
    found = nn.search(vectors, vectors.where("vec_id % 50 == 0"))
    assert len(found.collect()) == 30
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    sent = [k for k, line in enumerate(plan) if "BroadcastExchange" in line]
    assert sent
    for k in sent:
        below = next(line for line in plan[k + 1 :] if any(step in line for step in ("MapInPandas", "Aggregate", " Exchange", "Scan")))
        assert "MapInPandas" not in below


def test_large_codes_are_split_into_blocks(spark, monkeypatch):
    rng = np.random.default_rng(8)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(rng.normal(size=(120, 4)).tolist())], "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id % 50 == 0")
    whole = nn.search(vectors, queries).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(nn, "BLOCK_ROWS", 10)
    assert nn.search(vectors, queries).orderBy("query_id", "rank").collect() == whole
