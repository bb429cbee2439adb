"""The set-based scoring plans agree with the day-by-day model on real tables."""

import datetime as dt

import pytest
from daymodel import Model

from trendscore.operators import evidence as ev
from trendscore.operators import scoring as sc
from trendscore.plans import scoring
from trendscore.plans.scoring import ScoringTables

RANGES = [
    ("sf0.001", dt.date(2018, 1, 1), dt.date(2018, 1, 12)),
    ("sf0.001", dt.date(2019, 2, 25), dt.date(2019, 3, 6)),
    ("odd", dt.date(2018, 12, 28), dt.date(2019, 1, 4)),
]


@pytest.mark.parametrize("scale,start,end", RANGES)
def test_daily_scores_match_day_loop(spark, data_dir, scale, start, end):
    tables = str(data_dir / scale)
    want = Model(tables).daily(start, end)
    got = {
        (r.alert_event_id, r.day): (r.raw_score, r.score)
        for r in scoring.daily_alert_scores(spark, tables, start, end).collect()
    }
    assert len(got) == len(want)
    diffs = [(k, got.get(k), v) for k, v in want.items() if got.get(k) is None
             or abs(got[k][0] - v[0]) > 1e-9 or got[k][1] != v[1]]
    assert not diffs, diffs[:5]


def test_backfill_is_raw_of_daily(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    start, end = dt.date(2019, 3, 1), dt.date(2019, 3, 5)
    raw = {(r.alert_event_id, r.day): (r.raw_score, r.score)
           for r in scoring.backfill_raw_scores(spark, tables, start, end).collect()}
    daily = {(r.alert_event_id, r.day): r.raw_score
             for r in scoring.daily_alert_scores(spark, tables, start, end).collect()}
    assert {k: v[0] for k, v in raw.items()} == daily
    assert {v[1] for v in raw.values()} == {0}


def test_single_day_operators_match_model(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    model = Model(tables)
    as_of = dt.datetime(2019, 3, 15)
    t = ScoringTables.read(spark, tables)
    decayed = ev.decay_scores(t.inputs(), as_of)
    want = {(i[0], i[1]): float(model.value(i, as_of)) for i in model.indications
            if i[2] is not None and as_of - dt.timedelta(days=365) < i[2] <= as_of}
    got = {(r.event_id, r.pos): r.value for r in decayed.collect()}
    assert got == pytest.approx(want)
    zero = {r.alert_event_id: r.raw_score for r in sc.zero_fill_alerts(
        sc.sum_raw_scores(decayed, as_of), t.alerts, as_of).collect()}
    assert zero == pytest.approx({a: float(v) for a, v in model.raw(as_of).items()})


def test_score_as_of_time_with_time_of_day(spark, data_dir):
    from trendscore.plans import reports

    tables = str(data_dir / "sf0.001")
    model = Model(tables)
    at = dt.datetime(2018, 6, 15, 12, 0, 0)
    sums = model.raw(at)
    midnight = dt.datetime(2018, 6, 15)
    got = {r.alert_event_id: (r.day, r.raw_score, r.score)
           for r in reports.score_as_of_time(spark, tables, at).collect()}
    assert len(got) == len(sums)
    assert set(got) == set(sums)
    for a, v in sums.items():
        hist = [r for x, d, r in model.stored if x == a and at - dt.timedelta(days=365) < d < midnight]
        hist.append(float(v))
        assert got[a] == (at, pytest.approx(float(v)), Model.score(float(v), hist))
