"""Independent DuckDB SQL for the queries whose result SQL can state.

Each ``sql/<query>.sql`` file computes, over the input tables registered as
views under their table names, what the Spark job of the same name returns.
The tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
