"""The five-day worked example: two alerts, one delayed rule, three time rules."""

import datetime as dt

from builders import ALERTS, ELEMENT_RULES, IND_RULES, SCORES, docs, indication, rule

from trendscore.operators import evidence as ev
from trendscore.operators import scoring as sc


def _tables(spark):
    documents = docs(
        spark,
        [
            ("e1", "2019-03-12 00:00:00", [indication("i1", "A", "r1", [rule("a", 30.0), rule("b", 80.0)])]),
            ("e2", "2019-03-12 09:30:00", [indication("i2", "A", "zz", [rule("c", 40.0)])]),
            ("e3", "2019-02-21 07:57:57", [indication("i3", "A", "zz", [rule("d", 64.0)])]),
            ("e4", "2018-12-25 00:00:00", [indication("i4", "A", "zz", [rule("e", 99.0)])]),
            ("e5", "2019-03-12 00:00:00", [indication("i5", "Z", "r1", [rule("f", 50.0)])]),
        ],
    )
    alerts = spark.createDataFrame([("A", "a", 2), ("B", "b", 0)], ALERTS)
    rules = spark.createDataFrame([("r1", "r", 2)], IND_RULES)
    element_rules = spark.createDataFrame(
        [
            (1, "A", "Time", '[["03-01","03-31"]]', 2, 0.75),
            (2, "A", "Time", '[["01-01","06-30"]]', 1, 1.0),
            (3, "A", "Time", '[["12-20","01-10"]]', 9, 1.0),
        ],
        ELEMENT_RULES,
    )
    stored = spark.createDataFrame([], SCORES)
    return documents, alerts, rules, element_rules, stored


def test_five_day_example(spark):
    documents, alerts, rules, element_rules, stored = _tables(spark)
    inputs = ev.scoring_inputs(documents, alerts, rules, element_rules)
    raw = sc.daily_raw_scores(inputs, alerts, "2019-03-12", "2019-03-16")
    out = sc.score_days(raw, stored, alerts, "2019-03-12")
    got = {(r.alert_event_id, r.day.date().isoformat()): (r.raw_score, r.score) for r in out.collect()}
    expected_a = {
        "2019-03-12": (60.09, 60),
        "2019-03-13": (127.34, 60),
        "2019-03-14": (150.04, 60),
        "2019-03-15": (106.09, 42),
        "2019-03-16": (75.02, 30),
    }
    assert len(got) == 10
    for day, value in expected_a.items():
        assert got[("A", day)] == value
        assert got[("B", day)] == (0.0, 0)


def test_single_day_matches_range(spark):
    documents, alerts, rules, element_rules, _ = _tables(spark)
    inputs = ev.scoring_inputs(documents, alerts, rules, element_rules)
    one = sc.zero_fill_alerts(sc.sum_raw_scores(ev.decay_scores(inputs, "2019-03-14"), "2019-03-14"), alerts, "2019-03-14")
    got = {r.alert_event_id: r.raw_score for r in one.collect()}
    assert got == {"A": 150.04, "B": 0.0}
    sums = {r.alert_event_id: r.raw_score for r in sc.sum_raw_scores(ev.decay_scores(inputs, "2019-03-14"), "2019-03-14").collect()}
    assert "Z" in sums and dt.date(2019, 3, 14)
