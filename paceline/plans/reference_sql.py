"""Reference SQL for the reports: one ``<query>.sql`` file beside the plans.

Each file states in plain SQL (DuckDB dialect, over the data folder's tables
registered as views under their names) what a report returns; the tests run
both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
