"""Per-row and report queries agree with plain-Python computations on the tables."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from bruteforce import article_verdict, dictionary, lenient, load_object, records, search_verdict, tokens
from compare import as_multiset
from daymodel import parse

from trendscore.plans import ingest, scoring

SCALES = ["sf0.01", "odd"]


def rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def kept(doc):
    return [i for i in (doc["indications"] or []) if i is not None and i["id"] is not None]


@pytest.mark.parametrize("scale", SCALES)
def test_document_level_queries(spark, data_dir, scale):
    tables = str(data_dir / scale)
    docs = rows(tables, "event_documents")
    alerts = {r["id"]: r["damping_days"] for r in rows(tables, "alert_events")}
    lags = {r["id"]: r["effect_delay_days"] for r in rows(tables, "indication_rules")}
    d = dt.date(2019, 1, 1)
    want_age = {x["event_id"]: abs((parse(x["pub_date"]).date() - d).days) for x in docs if parse(x["pub_date"])}
    got_age = {r.event_id: r.age for r in scoring.event_age_days(spark, tables).collect()}
    assert got_age == want_age
    want_h, want_lag, want_rules = {}, {}, []
    for x in docs:
        for pos, ind in enumerate(kept(x)):
            dd = alerts.get(ind["alertEventId"])
            want_h[(x["event_id"], pos)] = dd if dd is not None and dd > 0 else 1
            want_lag[(x["event_id"], pos)] = lags.get(ind["scoreRuleId"]) or 0
            rs = [r for r in (ind["rules"] or []) if r is not None and r["id"] is not None]
            for rp, r in enumerate(rs):
                want_rules.append((x["event_id"], pos, rp, ind["alertEventId"], ind["scoreRuleId"], r["id"],
                                   r["baseScore"] or 0, r["effectDelayDays"] or 0,
                                   float(r["score"]) if r["score"] is not None else 0.0))
    assert {(r.event_id, r.pos): r.half_life for r in scoring.join_half_life(spark, tables).collect()} == want_h
    assert {(r.event_id, r.pos): r.lag for r in scoring.join_effect_delay(spark, tables).collect()} == want_lag
    assert as_multiset(scoring.normalize_documents(spark, tables).collect()) == as_multiset(want_rules)


@pytest.mark.parametrize("scale", SCALES)
def test_time_rules_and_wide_rows(spark, data_dir, scale):
    tables = str(data_dir / scale)
    want = {}
    for r in sorted(rows(tables, "element_rules"), key=lambda r: r["rule_seq"]):
        if r["element_type"] == "Time":
            want.setdefault(r["alert_event_id"], []).append(
                (r["rule_seq"], r["element_rule"], r["base_score"] or 0, r["weight"] or 0.0))
    got = {r.alert_event_id: [tuple(x) for x in r.rules] for r in scoring.load_time_rules(spark, tables).collect()}
    assert got == want
    wide = {}
    for r in rows(tables, "event_rows"):
        if not ("04".encode() <= r["row_key"].encode() < "0a".encode()):
            continue
        cells = {k: v for k, v in r["cells"]
                 if (k.split(":", 1)[0] == "cf") or k == "info:lang"}
        if cells:
            wide[r["row_key"]] = cells
    got_wide = {r.row_key: dict(r.cells) for r in scoring.wide_column_scan(spark, tables).collect()}
    assert got_wide == wide


STRICT = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


@pytest.mark.parametrize("scale", SCALES)
def test_search_side_queries(spark, data_dir, scale):
    tables = str(data_dir / scale)
    recs = records(tables, "search_messages")
    want_valid = {}
    for r in recs:
        obj = load_object(r["value"])
        if obj is not None and isinstance(obj.get("time"), str):
            t = obj["time"]
            le = lenient(t)
            strict = None
            if STRICT.match(t):
                try:
                    strict = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
                except ValueError:
                    strict = None
            want_valid[r["msg_offset"]] = (t, le, strict, le is not None)
    got_valid = {r.msg_offset: (r.time_text, r.lenient, r.strict, r.valid)
                 for r in ingest.validate_event_times(spark, tables).collect()}
    assert got_valid == want_valid

    words, longest = dictionary(tables)
    parts, late = {}, {}
    for r in recs:
        reason, q, t = search_verdict(r["value"])
        if reason is not None or not isinstance(q, str):
            continue
        key = (f"{t.year:04d}", f"{t.month:02d}", f"{t.day:02d}")
        for _, tok in tokens(q, words, longest):
            if len(tok) < 2:
                continue
            parts[key] = parts.get(key, 0) + 1
            delay = (r["msg_time"].date() - t.date()).days
            n, nl, mx = late.get(key, (0, 0, 0))
            late[key] = (n + 1, nl + (delay > 0), max(mx, delay if delay > 0 else 0))
    got_parts = {(r.year, r.month, r.day): r.rows for r in ingest.distinct_partitions(spark, tables).collect()}
    assert got_parts == parts
    got_late = {(r.year, r.month, r.day): (r.rows, r.late_rows, r.max_delay_days)
                for r in ingest.late_record_report(spark, tables).collect()}
    assert got_late == late


@pytest.mark.parametrize("scale", SCALES)
def test_article_side_queries(spark, data_dir, scale):
    tables = str(data_dir / scale)
    recs = records(tables, "article_messages")
    counts, toks, stages = {}, [], {}
    for r in recs:
        v = article_verdict(r["value"])
        stage = "accepted" if v[0] is None else f"rejected:{v[0]}"
        stages[stage] = stages.get(stage, 0) + 1
        if v[0] is not None:
            continue
        pub, obj = v[1], json.loads(r["value"])
        key = (v[4], f"{pub.year:04d}", f"{pub.month:02d}", f"{pub.day:02d}")
        a, ids, chars = counts.get(key, (0, set(), 0))
        ident = obj.get("id")
        if ident is not None and not isinstance(ident, str):
            ident = json.dumps(ident)
        counts[key] = (a + 1, ids | ({ident} if ident is not None else set()), chars + (v[3][0] or 0))
        for pos, t in enumerate(v[5]):
            toks.append((r["msg_offset"], pos, *t))
    got = {(r.sourcetype, r.year, r.month, r.day): (r.articles, r.distinct_ids, r.content_chars)
           for r in ingest.article_counts_by_source_day(spark, tables).collect()}
    assert got == {k: (a, len(ids), c) for k, (a, ids, c) in counts.items()}
    assert as_multiset(ingest.decode_article_tokens(spark, tables).collect()) == as_multiset(toks)

    groups = {}
    for t in toks:
        k = (t[8], t[9])
        total, arts = groups.get(k, (0, set()))
        groups[k] = (total + (t[6] or 0), arts | {t[0]})

    def key(item):
        (text, typ), (total, arts) = item
        return (-total, -len(arts), text is None, (text or "").encode(), typ is None, (typ or "").encode())

    top = sorted(groups.items(), key=key)[:100]
    want_top = [(i + 1, k[0], k[1], v[0], len(v[1])) for i, (k, v) in enumerate(top)]
    got_top = sorted(tuple(r) for r in ingest.article_token_leaderboard(spark, tables).collect())
    assert got_top == want_top

    st = {(r.job, r.stage): r.n for r in ingest.stage_counts(spark, tables).collect()}
    assert st[("articles", "records")] == len(recs)
    assert st[("articles", "rows")] == pq.read_metadata(f"{tables}/article_messages.parquet").num_rows
    assert st[("articles", "tokens")] == len(toks)
    for stage, n in stages.items():
        assert st[("articles", stage)] == n


@pytest.mark.parametrize("scale", SCALES)
def test_small_per_record_queries(spark, data_dir, scale):
    from bruteforce import norm_date, norm_ts

    from trendscore.plans import words

    tables = str(data_dir / scale)
    exact = {}
    for r in rows(tables, "hot_words"):
        k = (r["year"], r["month"], r["day"])
        n, ws = exact.get(k, (0, set()))
        exact[k] = (n + 1, ws | ({r["word"]} if r["word"] is not None else set()))
    for r in words.approx_distinct_words_per_day(spark, tables).collect():
        n, ws = exact[(r.year, r.month, r.day)]
        assert r.words == n
        assert abs(r.distinct_words - len(ws)) <= 0.05 * len(ws)
    assert len(exact) == words.approx_distinct_words_per_day(spark, tables).count()

    recs = records(tables, "search_messages")
    keys = {}
    for r in recs:
        reason, _, t = search_verdict(r["value"])
        if reason is None:
            keys[r["msg_offset"]] = (f"{t.year:04d}", f"{t.month:02d}", f"{t.day:02d}")
    assert {r.msg_offset: (r.year, r.month, r.day) for r in ingest.derive_day_keys(spark, tables).collect()} == keys

    want_ts, want_d = {}, {}
    for r in records(tables, "article_messages"):
        obj = load_object(r["value"])
        if obj is None:
            continue
        want_ts[r["msg_offset"]] = (norm_ts(obj.get("pubDate")), norm_ts(obj.get("updateTime")), norm_ts(obj.get("uptime")))
        want_d[r["msg_offset"]] = norm_date(obj.get("pubDay"))
    got_ts = {r.msg_offset: (r.pub_date, r.update_time, r.up_time) for r in ingest.normalize_timestamps(spark, tables).collect()}
    assert got_ts == want_ts
    assert {r.msg_offset: r.pub_day for r in ingest.normalize_dates(spark, tables).collect()} == want_d


def test_search_stage_counts(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    recs = records(tables, "search_messages")
    words, longest = dictionary(tables)
    stages, n_words = {}, 0
    for r in recs:
        reason, q, _ = search_verdict(r["value"])
        stage = "accepted" if reason is None else f"rejected:{reason}"
        stages[stage] = stages.get(stage, 0) + 1
        if reason is None and isinstance(q, str):
            n_words += sum(1 for _, t in tokens(q, words, longest) if len(t) >= 2)
    st = {(r.job, r.stage): r.n for r in ingest.stage_counts(spark, tables).collect()}
    assert st[("searches", "records")] == len(recs)
    assert st[("searches", "words")] == n_words
    for stage, n in stages.items():
        assert st[("searches", stage)] == n
