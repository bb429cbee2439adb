"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` computes the same result as the query of that name over
the stored tables registered as views under their table names.  The tests run
both and compare; the SQL is not used by the jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
