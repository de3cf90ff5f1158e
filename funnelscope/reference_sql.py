"""Reference SQL for DuckDB, kept beside the operators as `<query>.sql` files.

Each file states in plain SQL what one query returns, over the tables
registered as views under their names. Tests run the same query on Spark
and on DuckDB and compare the results.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(PACKAGE_DIR.rglob("*.sql"))}


def all_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {name: path.read_text() for name, path in sql_files().items()}
