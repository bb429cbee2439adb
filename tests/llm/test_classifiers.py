"""Held-out accuracy of the classifiers, and their results for odd rows."""

import random

from trendscore.llm import language_id, quality


def test_quality_of_held_out_documents(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = quality.document_quality(spark, tables).collect()
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert len(rows) == 1000 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held) > 50


def test_quality_of_odd_rows(spark):
    odd = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (2, "x " * 50000, "b")], "doc_id long, text string, score string")
    model = quality.learn(odd.selectExpr("doc_id", "text", "cast(null as int) label"))
    assert [r.score for r in quality.score_quality(odd, model).collect()] == [0.5] * 3
    one = quality.learn(spark.createDataFrame([(1, "A b.", 1)], "doc_id long, text string, label int"))
    assert [round(r.score, 6) for r in quality.score_quality(odd, one).collect()] == [1.0] * 3
    assert quality.score_quality(odd.limit(0), one).count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = [r for r in language_id.document_languages(spark, tables).collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.97 * len(held) > 100


def test_spans_scripts_and_odd_texts(spark):
    english, german, greek = "the cat sat on that mat with them " * 3, "die katze sitzt auf einer matte und schläft " * 3, "η γάτα κάθεται στο χαλί "
    known = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, greek, "el"), (4, "?", None)], "doc_id long, text string, lang string")
    model = language_id.learn(known)
    texts = [None, "", "12 …!", english, english + german, greek + "12", "кошка", "漢字 かな", "the"]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string"), model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "de", "el"]
    assert got[6].lang_pred in model.names and got[7].lang_pred in model.names and got[8].lang_pred == "en"
    assert [s.lang for s in got[4].spans] == ["en", "de"]
    assert abs(got[4].spans[1].start - len(english)) <= 12
    nothing = language_id.learn(known.limit(0))
    assert {r.lang_pred for r in language_id.identify(known, nothing).collect()} == {"und"}


def test_more_languages_than_a_byte_counts(spark):
    # Languages made up for the test, each with words of its own.
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)) for _ in range(140)]
    known = spark.createDataFrame([(i, t, f"l{i:03}") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = language_id.identify(known, language_id.learn(known)).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: f"l{i:03}" for i in range(140)}
