"""Reference SQL of the reports, one ``<report>.sql`` file each.

The statements are written for DuckDB over the Parquet tables registered as
views under their table names; the test suite runs them against the same
files and compares the results with the Spark reports.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
