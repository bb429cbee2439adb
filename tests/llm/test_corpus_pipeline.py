"""All stages of the training corpus in sequence, over documents made up for the test."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, cut string, spans int, quality_score string"
NORMAL, COPY, REPEATING, NULL, EMPTY, TWICE, TESTED = range(1, 8)


def tables(spark, folder, rows, test_item):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    # Without labels every document scores 0.5 and is accepted.
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("t1", test_item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_odd_rows_and_clashing_columns(spark, tmp_path):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    normal, own, item = text(150), text(90), text(20)
    passage = " ".join(normal.split()[20:90])
    texts = [
        (NORMAL, normal), (COPY, normal + " end"), (REPEATING, f"{own} {passage} tail"), (NULL, None), (EMPTY, ""),
        (TWICE, f"{passage} {text(40)}é"), (TESTED, f"{text(30)} {item} {text(30)}"),
    ]
    texts.append(texts[TWICE - 1])
    rows = [(i, t, "en", "s", len(t or ""), f"cut{i}", i, f"score{i}") for i, t in texts]
    out = corpus_pipeline.run(spark, tables(spark, tmp_path, rows, item)).collect()
    assert sorted(r.doc_id for r in out) == [NORMAL, REPEATING, NULL, EMPTY, TWICE, TWICE]
    for r in out:
        assert (r.cut, r.spans, r.quality_score) == (f"cut{r.doc_id}", r.doc_id, f"score{r.doc_id}")
        assert r.n_chars == len(r.text or "") and (r.n_tokens > 0) == bool(r.text)
    kept = {r.doc_id: r.text for r in out}
    assert kept[NORMAL] == normal and kept[NULL] is None and kept[EMPTY] == ""
    assert kept[REPEATING].split() == [*own.split(), "tail"]
    assert passage not in kept[TWICE] and kept[TWICE].endswith("é")


def test_no_documents(spark, tmp_path):
    out = corpus_pipeline.run(spark, tables(spark, tmp_path, [], "an item"))
    assert out.count() == 0 and {"doc_id", "token_ids", "n_tokens"} <= set(out.columns)
