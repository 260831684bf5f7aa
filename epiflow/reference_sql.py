"""Reference SQL for DuckDB, used by the test suite to check queries.

Each ``<query>.sql`` file beside the operators states, over views named after the
landed tables, what the query of that name returns."""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def all_sql() -> dict:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
