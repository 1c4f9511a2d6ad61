"""SQL statements of what some jobs return, one ``.sql`` file per job in the
``sql`` folder beside this module. They are written for DuckDB over the
input tables registered as views by name, and the tests compare each job
with its statement."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def result_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
