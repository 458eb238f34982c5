"""Reference SQL for queries whose result SQL can state over the stored tables.

Each file in ``sql/`` computes what one query returns, for DuckDB with every
table registered as a view under its name. Tests compare the queries with
them. Those that read events share the parsing in ``events.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    query = (SQL_DIR / f"{name}.sql").read_text()
    return (SQL_DIR / "events.sql").read_text() + query if "events.sql" in query else query
