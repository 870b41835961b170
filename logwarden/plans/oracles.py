"""DuckDB SQL stating what some jobs return, kept beside the jobs as an
independent check. Each job's SQL lives in ``sql/<job>.sql`` and reads the raw
tables as views named after them."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
