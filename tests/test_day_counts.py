"""Row counts of each scored day against counting every day's window by itself."""

import datetime as dt

from daymodel import DAY, YEAR, parse, rows

from trendscore.plans import reports


def test_counts_equal_each_days_own_window(spark, data_dir):
    for tables in (str(data_dir / "sf0.001"), str(data_dir / "odd")):
        start, end = dt.datetime(2018, 11, 20), dt.datetime(2019, 1, 10)
        documents = []
        for doc in rows(tables, "event_documents"):
            kept = [i["alertEventId"] for i in doc["indications"] or [] if i and i["id"] is not None]
            if p := parse(doc["pub_date"]):
                documents.append((p, kept))
        ids = {r["id"] for r in rows(tables, "alert_events")}
        stored = [r["day"] for r in rows(tables, "alert_daily_scores") if r["day"] < start]
        want, day = [], start
        while day <= end:
            inside = [alerts for p, alerts in documents if day - YEAR < p <= day]
            named = [a for alerts in inside for a in alerts]
            own = len(ids) * min((day - start).days + 1, 365)
            history = sum(day - YEAR < d <= day for d in stored) + own
            want.append((day, len(inside), len(named), sum(a not in ids for a in named), len(ids & set(named)), history, len(ids)))
            day += DAY
        got = reports.scoring_stage_counts(spark, tables, start.date(), end.date()).orderBy("day").collect()
        assert [tuple(r) for r in got] == want


def test_score_changes_skip_unscored_days(spark):
    day = lambda n: dt.datetime(2019, 1, n)
    scores = spark.createDataFrame(
        [("a", day(1), 1.0, 5), ("a", day(2), 1.0, None), ("a", day(4), 1.0, 3), ("a", day(4), 2.0, 9), ("a", day(9), 1.0, 9), ("b", day(4), 1.0, 0)],
        "alert_event_id string, day timestamp_ntz, raw_score double, score int",
    )
    got = reports.score_changes(scores).orderBy("alert_event_id", "day").collect()
    assert [tuple(r) for r in got] == [
        ("a", day(1), 5, None, None, None), ("a", day(4), 9, day(1), 5, 4), ("a", day(9), 9, day(4), 9, 0), ("b", day(4), 0, None, None, None),
    ]
