"""Score reports agree with the day-by-day model and the decayed values."""

import datetime as dt

import pytest
from daymodel import Model

from trendscore.operators import evidence as ev
from trendscore.plans import reports
from trendscore.plans.scoring import ScoringTables

BANDS = [("<=0", None, 0), ("1-60", 1, 60), ("61-80", 61, 80), ("81-100", 81, 100)]


@pytest.fixture(scope="module")
def model_days(data_dir):
    tables = str(data_dir / "sf0.001")
    return tables, Model(tables).daily(dt.date(2019, 3, 1), dt.date(2019, 3, 5))


def test_alert_score_leaderboard(spark, model_days):
    tables, daily = model_days
    want = []
    for day in {d for _, d in daily}:
        rows = sorted(((a, v) for (a, d), v in daily.items() if d == day), key=lambda x: (-x[1][1], -x[1][0], x[0]))
        want += [(day, i + 1, a, v[1]) for i, (a, v) in enumerate(rows[:10])]
    got = reports.alert_score_leaderboard(spark, tables, "2019-03-01", "2019-03-05").collect()
    assert sorted((r.day, r.rank, r.alert_event_id, r.score) for r in got) == sorted(want)


def test_score_band_counts(spark, model_days):
    tables, daily = model_days
    want = {}
    for (a, day), (raw, score) in daily.items():
        for label, lo, hi in BANDS:
            if (lo is None and score <= hi) or (lo is not None and lo <= score <= hi):
                n, tot = want.get((day, label), (0, 0.0))
                want[(day, label)] = (n + 1, tot + raw)
    got = {(r.day, r.band): (r.rows, r.raw_total) for r in
           reports.score_band_counts(spark, tables, "2019-03-01", "2019-03-05").collect()}
    assert len(got) == 5 * 4
    for key, (n, tot) in got.items():
        wn, wt = want.get(key, (0, 0.0))
        assert n == wn and tot == pytest.approx(wt)


def test_alert_evidence_breakdown(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    as_of = dt.datetime(2019, 3, 15)
    t = ScoringTables.read(spark, tables)
    alerts = {r.id for r in t.alerts.collect()}
    decayed = ev.decay_scores(t.inputs(), as_of).collect()
    per_doc, totals = {}, {}
    for r in decayed:
        if r.alert_event_id in alerts:
            per_doc[(r.alert_event_id, r.event_id)] = per_doc.get((r.alert_event_id, r.event_id), 0) + round(r.value * 100)
            totals[r.alert_event_id] = totals.get(r.alert_event_id, 0) + round(r.value * 100)
    want = []
    for a in totals:
        docs = sorted(((e, c) for (x, e), c in per_doc.items() if x == a), key=lambda x: (-x[1], x[0]))
        want += [(a, i + 1, e, c / 100) for i, (e, c) in enumerate(docs[:10])]
    got = reports.alert_evidence_breakdown(spark, tables, as_of).collect()
    assert sorted((r.alert_event_id, r.rank, r.event_id, round(r.contribution, 2)) for r in got) == sorted(want)
    for r in got:
        raw = totals[r.alert_event_id] / 100
        assert r.raw_score == pytest.approx(raw)
        assert r.share == (None if raw == 0 else pytest.approx(r.contribution / raw))
