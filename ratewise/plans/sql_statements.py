"""SQL statements (DuckDB dialect) that state what some jobs return, for value checks.

Each ``.sql`` file beside the job modules is named after the job it restates and reads the
input tables as views of the same names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def sql_statements() -> dict[str, str]:
    """``{job name: SQL}`` for every job with a SQL statement."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
