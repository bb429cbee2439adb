"""A plain-Python, day-by-day model of alert scoring, for checking the Spark plans.

It follows the rules literally: for each as-of day, collect the evidence in
the trailing 365 days, decay and round each indication, sum per alert, store
the day, then score it against the stored history of the trailing year.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

DAY = dt.timedelta(days=1)
YEAR = dt.timedelta(days=365)
STRICT = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def parse(text):
    if text is None or not STRICT.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def half_up(x: float, places: int) -> Decimal:
    q = Decimal(1).scaleb(-places)
    return Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP)


class Model:
    def __init__(self, tables_dir):
        self.alerts = {r["id"]: (r["damping_days"] or 0) for r in rows(tables_dir, "alert_events")}
        self.lags = {r["id"]: (r["effect_delay_days"] or 0) for r in rows(tables_dir, "indication_rules")}
        rules = [r for r in rows(tables_dir, "element_rules") if r["element_type"] == "Time"]
        self.time_rules = {}
        for r in sorted(rules, key=lambda r: r["rule_seq"]):
            wt = (r["base_score"] or 0) * (r["weight"] or 0.0)
            self.time_rules.setdefault(r["alert_event_id"], []).append((json.loads(r["element_rule"]), wt))
        self.stored = [
            (r["alert_event_id"], r["day"], r["raw_score"]) for r in rows(tables_dir, "alert_daily_scores")
        ]
        self.indications = []
        for doc in rows(tables_dir, "event_documents"):
            p = parse(doc["pub_date"])
            kept = [i for i in (doc["indications"] or []) if i is not None and i["id"] is not None]
            for pos, ind in enumerate(kept):
                scores = [
                    float(r["score"]) if r["score"] is not None else 0.0
                    for r in (ind["rules"] or [])
                    if r is not None and r["id"] is not None
                ]
                base = max(0.0, max(scores) if scores else 0.0)
                self.indications.append((doc["event_id"], pos, p, ind["alertEventId"], ind["scoreRuleId"], base))

    def weight(self, alert, p):
        md = p.strftime("%m-%d")
        for ranges, wt in self.time_rules.get(alert, []):
            if any(a <= md <= b for a, b in ranges):
                return wt
        return 0.0

    def value(self, ind, as_of):
        _, _, p, alert, rule, base = ind
        d = self.alerts.get(alert)
        h = d if d is not None and d > 0 else 1
        lag = self.lags.get(rule, 0)
        age = abs((as_of.date() - p.date()).days)
        return half_up(base * 0.5 ** (abs(age - lag) / h) * self.weight(alert, p), 2)

    def raw(self, as_of):
        sums = {a: Decimal(0) for a in self.alerts}
        for ind in self.indications:
            p = ind[2]
            if p is not None and as_of - YEAR < p <= as_of and ind[3] in sums:
                sums[ind[3]] += self.value(ind, as_of)
        return sums

    @staticmethod
    def score(raw, history):
        vals = sorted(history, reverse=True)
        n = len(vals)
        k1 = max(1, (2 * n + 5) // 10)
        k2 = max(1, (n + 10) // 20)
        s1, s2, smax = vals[k1 - 1], vals[k2 - 1], vals[0]

        def div(a, b):
            return None if b == 0 else a / b

        if 0 <= raw <= s1:
            x = div(raw, s1)
            x = None if x is None else x * 60
        elif s1 < raw <= s2:
            x = div(raw - s1, s2 - s1)
            x = None if x is None else x * 20 + 60
        else:
            x = div(raw - s2, smax - s2)
            x = None if x is None else x * 20 + 80
        x = min(0.0 if x is None else x, 100.0)
        return int(half_up(x, 0))

    def daily(self, start: dt.date, end: dt.date):
        """(alert, day) -> (raw_score, score), storing each day before the next."""
        t0 = dt.datetime.combine(start, dt.time())
        store = [(a, d, r) for a, d, r in self.stored if d < t0]
        out = {}
        day = t0
        while day.date() <= end:
            sums = self.raw(day)
            store = [s for s in store if s[1] != day]
            store += [(a, day, float(v)) for a, v in sums.items()]
            for a, v in sums.items():
                hist = [r for x, d, r in store if x == a and day - YEAR < d <= day]
                out[(a, day)] = (float(v), self.score(float(v), hist))
            day += DAY
        return out
