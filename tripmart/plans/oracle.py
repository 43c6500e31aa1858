"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the query of that
name, written independently over the raw tables registered as views under
their own names.  The tests compare both.  ``__TRIP_CTES__`` in a file
stands for the shared CTEs of ``sql/common/trip_ctes.sql`` (zones and each
service's deduplicated, conformed, tagged and valid trips).  The SQL uses
``now()`` as the run's reference time.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
TRIP_CTES = "__TRIP_CTES__"


def _expand(text: str) -> str:
    if TRIP_CTES in text:
        common = (SQL_DIR / "common" / "trip_ctes.sql").read_text()
        text = text.replace(TRIP_CTES, common.strip())
    return text


def load(name: str) -> str:
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def load_all() -> dict[str, str]:
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
