"""Reference SQL definitions of the queries, used as documentation and to validate the Spark jobs independently.

A query function ``f`` in ``<package>/queries.py`` is defined by ``<package>/sql/f.sql`` if it can be expressed in
SQL. The files use the DuckDB dialect, query views named after the raw tables, and may reference the CTEs in
``model/sql/cleaned_tables.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).parent / "model" / "sql" / "cleaned_tables.sql"


def get_sql_definition(query_func: Callable) -> str | None:
    """Return a self-contained SQL statement equivalent to a query function, or None if it has no SQL file."""
    path = (
        Path(inspect.getfile(query_func)).parent / "sql" / f"{query_func.__name__}.sql"
    )
    return (
        prepend_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def prepend_shared_ctes(select_sql: str) -> str:
    """Prepend the CTEs for the cleaned tables and the star schema so that ``select_sql`` can reference them."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"
