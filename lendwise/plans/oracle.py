"""DuckDB statements that state what a job returns, for testing the jobs.

Each ``sql/<name>.sql`` file is a standalone DuckDB query over the input
tables registered as views under their table names. Jobs whose result depends
on a fitted model or on simulated draws have no statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The DuckDB statement ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
