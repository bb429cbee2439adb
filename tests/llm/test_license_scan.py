"""Licence scans against a plain computation of the coefficient."""

import re
from collections import Counter

from trendscore.llm import license_scan as ls


def pairs(text):
    words = [w for w in re.split(r"[^\w]+|_", text.lower()) if w]
    return Counter(zip(words, words[1:])) if len(words) > 1 else Counter(words)


def test_scan_equals_direct_comparison(spark):
    texts = [None, "", "...", "MIT", "x " * 5000, "Some text.\nReleased under the MIT License.\nAll rights reserved.",
             "released  UNDER the -- MIT license", "Licensed under the Apache License,\nVersion 2.0.", "rights rights rights reserved",
             "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.\r\nÉtude", "All rights reserved by the author"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(5, texts[5], "again")], "doc_id long, text string, license string")
    rows = ls.scan_licenses(docs, spark.createDataFrame(ls.NOTICES, ls.TEMPLATES)).collect()
    got = {(r.doc_id, r.passage): (r.license, round(r.dice, 9)) for r in rows}
    assert len(got) == len(rows)
    for (i, passage), (name, dice) in got.items():
        own, known = pairs(passage), pairs(dict(ls.NOTICES)[name])
        assert passage in texts[i] and dice == round(2 * (own & known).total() / (own.total() + known.total()), 9) >= ls.MIN_DICE
    want = {}
    for i, t in enumerate(texts):
        for passage in {*re.split(r"\r\n|\n", t or ""), t or ""}:
            own = pairs(passage)
            scored = [(2 * (own & pairs(n)).total() / (own.total() + pairs(n).total()), name) for name, n in ls.NOTICES]
            if own and max(scored)[0] >= ls.MIN_DICE:
                want[i, passage] = (max(scored)[1], round(max(scored)[0], 9))
    # Every line and whole text that matches is found, by the passage in it that matches best.
    assert len(want) >= 7
    for (i, passage), (name, dice) in want.items():
        assert any(i == k and part in passage and found == name and own >= dice for (k, part), (found, own) in got.items())
    trimmed = {(i, re.sub(r"^\W+|\W+$", "", passage)) for i, passage in want}
    assert got.keys() - trimmed == {(11, "All rights reserved")}


def test_texts_and_notices_within_documents(spark):
    known = ls.known_templates()
    # Made-up documents around licence texts.
    docs = [(i, f"Some words before.\nCopyright 2024 Acme\n\n{text}\nSome words after it.") for i, (_, text) in enumerate(known)]
    docs += [(100, "Copyright 2024 Acme. All rights reserved. Call us."), (101, "It is so.\nLicensed under the Apache\nLicense, Version 2.0. It is new.")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {}
    for r in ls.scan_licenses(frame, spark.createDataFrame(known, ls.TEMPLATES)).collect():
        got.setdefault(r.doc_id, []).append(r.license)
    assert got == {**{i: [name] for i, (name, _) in enumerate(known)}, 100: ["all-rights-reserved"], 101: ["Apache-2.0"]}
    one = ls.scan_licenses(frame, spark.createDataFrame([("x", "Acme"), ("none", "...")], ls.TEMPLATES))
    assert {(r.license, r.dice, r.passage) for r in one.collect()} == {("x", 1.0, "Acme")}


def test_without_documents_or_templates(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.")], "doc_id long, text string")
    templates = spark.createDataFrame(ls.NOTICES, ls.TEMPLATES)
    assert ls.scan_licenses(docs.limit(0), templates).count() == 0
    assert ls.scan_licenses(docs, templates.limit(0)).count() == 0
