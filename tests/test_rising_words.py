"""Rising words agree with a direct count over the stored words."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from bruteforce import lenient_date

from trendscore.plans import words


def test_rising_words_match_direct_count(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    counts = {}
    for r in pq.read_table(f"{tables}/hot_words.parquet").to_pylist():
        w = r["word"]
        if w is None or len(w) < 2:
            continue
        d = lenient_date(f"{r['year']}-{r['month']}-{r['day']}")
        counts[(d, w)] = counts.get((d, w), 0) + 1
    rows = []
    for (d, w), c in counts.items():
        prior = sum(counts.get((d - dt.timedelta(days=i), w), 0) for i in range(1, 8)) / 7.0
        rows.append((d, w, c, prior, (c + 1) / (prior + 1)))
    want = []
    for d in {r[0] for r in rows}:
        day_rows = sorted((r for r in rows if r[0] == d), key=lambda r: (-r[4], -r[2], r[1].encode()))
        want += [(d, i + 1, r[1], r[2]) for i, r in enumerate(day_rows[:20])]
    got = words.rising_words(spark, tables).collect()
    assert sorted((r.day, r.rank, r.word, r["count"]) for r in got) == sorted(want)
    by_key = {(r.day, r.word): (r.prior_avg, r.lift) for r in got}
    for d, w, c, prior, lift in rows:
        if (d, w) in by_key:
            assert by_key[(d, w)] == (pytest.approx(prior), pytest.approx(lift))
