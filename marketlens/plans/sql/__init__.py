"""DuckDB SQL that states the result of a job exactly, one ``<job>.sql`` file per job.

The SQL runs over views named like the tables (``shop_orders``, ``payments``...)
and is used by the tests to check the Spark jobs on real table samples.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
