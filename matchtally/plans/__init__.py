"""Jobs: functions of (spark, root) that read the stored tables under ``root``
and return the result of one query, plus the SQL that states some of them
independently (see ``reference_sql``)."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Plain SQL (DuckDB dialect) stating what the job ``name`` returns.

    The tables are expected as views under their own names. The SQL is written
    in the straightforward join-per-counter form, so comparing it with the job
    checks the job's rewritten plan.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
