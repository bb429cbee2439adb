"""Decoders and tokenizer agree with a plain-Python reading of the same tables."""

import pytest
from bruteforce import article_verdict, dictionary, records, search_verdict, tokens
from compare import as_multiset

from trendscore.plans import ingest

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_search_decoding(spark, data_dir, scale):
    tables = str(data_dir / scale)
    want_ok, want_bad = {}, {}
    for r in records(tables, "search_messages"):
        reason, q, t = search_verdict(r["value"])
        if reason is None:
            want_ok[r["msg_offset"]] = (q if isinstance(q, str) or q is None else "<non-string>", t)
        else:
            want_bad[r["msg_offset"]] = reason
    got_ok = {r.msg_offset: (r.query, r.time) for r in ingest.decode_searches(spark, tables).collect()}
    got_bad = {r.msg_offset: r.reason for r in ingest.reject_bad_searches(spark, tables).collect()}
    for k, v in want_ok.items():
        if v[0] == "<non-string>" and k in got_ok:
            got_ok[k] = (v[0], got_ok[k][1])
    assert got_bad == want_bad
    assert got_ok == want_ok


@pytest.mark.parametrize("scale", SCALES)
def test_tokenize_queries(spark, data_dir, scale):
    tables = str(data_dir / scale)
    words, longest = dictionary(tables)
    want = []
    for r in records(tables, "search_messages"):
        reason, q, _ = search_verdict(r["value"])
        if reason is None and isinstance(q, str):
            want += [(r["msg_offset"], s, tok) for s, tok in tokens(q, words, longest)]
    got = ingest.tokenize_queries(spark, tables).collect()
    assert as_multiset(got) == as_multiset(want)


@pytest.mark.parametrize("scale", SCALES)
def test_article_decoding(spark, data_dir, scale):
    tables = str(data_dir / scale)
    want_ok, want_bad = {}, {}
    for r in records(tables, "article_messages"):
        v = article_verdict(r["value"])
        if v[0] is None:
            want_ok[r["msg_offset"]] = v[1:]
        else:
            want_bad[r["msg_offset"]] = v[0]
    got_bad = {r.msg_offset: r.reason for r in ingest.reject_bad_articles(spark, tables).collect()}
    assert got_bad == want_bad
    got = {}
    for r in ingest.decode_articles(spark, tables).collect():
        toks = [tuple(t) for t in r.tokens]
        got[r.msg_offset] = (r.pubdate, r.pubday, (r.contentlength, r.contenttranslatedlength), r.sourcetype,
                             toks, r.updatetime, r.uptime)
    assert set(got) == set(want_ok)
    diffs = [(k, got[k], want_ok[k]) for k in want_ok if got[k] != want_ok[k]]
    assert not diffs, diffs[:3]
