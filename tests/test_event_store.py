"""The wide-column event rows as a typed table."""

import pyarrow.parquet as pq
from bruteforce import lenient

from trendscore.plans import scoring
from trendscore.sources import documents
from trendscore.sources import tables as tb

COLUMNS = ["cf:title", "cf:pub_date", "cf:source", "cf:alert_id", "info:lang", "info:crawler"]


def test_every_cell_appears_once(spark, data_dir):
    for name in ("sf0.01", "odd"):
        want = []
        for row in pq.read_table(data_dir / name / "event_rows.parquet").to_pylist():
            cells = dict(row["cells"] or [])
            if cells:
                typed = [cells.pop(c, None) for c in COLUMNS]
                typed[1] = lenient(typed[1])
                want.append((row["row_key"], *typed, sorted(cells.items())))
        got = [(*tuple(r)[:-1], sorted(r.other_cells.items())) for r in scoring.load_event_store(spark, str(data_dir / name)).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_key_range_reaches_the_scan(spark, small_tables, capsys):
    documents.wide_column_scan(tb.read_table(spark, small_tables, tb.EVENT_ROWS), "04", "0a").explain("formatted")
    assert "GreaterThanOrEqual(row_key,04), LessThan(row_key,0a)" in capsys.readouterr().out
