"""Randomly generated scoring tables with odd rows: Spark plans equal the day-by-day model.

All rows are made up for the test.
"""

import datetime as dt
import random
import tempfile

from builders import ALERTS, DOCS, ELEMENT_RULES, IND_RULES, SCORES
from daymodel import Model

from trendscore.plans import scoring


def _tables(spark, folder, seed):
    rng = random.Random(seed)
    alerts = [(f"A{i}", "a", rng.choice([None, -3, 0, 1, 2, 7, 30])) for i in range(6)]
    rules = [(f"R{i}", "r", rng.choice([None, 0, 1, 3, 10])) for i in range(5)]
    ranges = ['[["01-01","12-31"]]', '[["12-20","01-10"]]', '[["03-01","03-31"],["02-15","02-29"]]', '[]', '[["06-01","06-30"]]']
    elements = [
        (i, f"A{rng.randint(0, 6)}", rng.choice(["Time", "Time", "Keyword", "time"]), rng.choice(ranges),
         rng.choice([None, 1, 2, 5]), rng.choice([None, -1.0, 0.0, 0.5, 1.25]))
        for i in range(12)
    ]
    docs = []
    base = dt.datetime(2018, 12, 1)
    for i in range(60):
        p = base + dt.timedelta(days=rng.randint(0, 120), hours=rng.choice([0, 0, 9, 23]), minutes=rng.choice([0, 30]))
        inds = []
        for j in range(rng.randint(0, 3)):
            rs = [(f"x{k}", "i", "a", "n", "d", None, None, rng.choice([None, -5.0, 0.5, 12.25, 80.0]), [], "l")
                  for k in range(rng.randint(0, 3))]
            rs.append(None) if rng.random() < 0.2 else None
            inds.append((None if rng.random() < 0.1 else f"i{j}", rng.choice([f"A{rng.randint(0, 7)}", None]), "n", "d",
                         1, 9.9, rng.choice([f"R{rng.randint(0, 6)}", None]), rs))
        if rng.random() < 0.1:
            inds.append(None)
        pub = None if rng.random() < 0.05 else p.strftime("%Y-%m-%d %H:%M:%S")
        docs.append((f"e{i}", pub, inds if rng.random() > 0.05 else None))
    stored = [(f"A{rng.randint(0, 6)}", dt.datetime(2018, 12, 1) + dt.timedelta(days=rng.randint(0, 30)),
               round(rng.uniform(0, 50), 2), None) for _ in range(80)]
    stored += stored[:10]
    for name, rows, schema in [
        ("alert_events", alerts, ALERTS), ("indication_rules", rules, IND_RULES),
        ("element_rules", elements, ELEMENT_RULES), ("event_documents", docs, DOCS),
        ("alert_daily_scores", stored, SCORES),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_random_tables(spark):
    for seed in (1, 2, 3):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        _tables(spark, folder, seed)
        start, end = dt.date(2019, 1, 1), dt.date(2019, 1, 12)
        want = Model(folder).daily(start, end)
        got = {(r.alert_event_id, r.day): (r.raw_score, r.score)
               for r in scoring.daily_alert_scores(spark, folder, start, end).collect()}
        assert set(got) == set(want)
        diffs = [(k, got[k], v) for k, v in want.items() if abs(got[k][0] - v[0]) > 1e-9 or got[k][1] != v[1]]
        assert not diffs, (seed, diffs[:5])
