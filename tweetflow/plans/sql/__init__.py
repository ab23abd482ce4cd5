"""DuckDB SQL stating what a query returns, one ``<query>.sql`` file per query.

The SQL reads the stored tables as views named after them (``tweet_lines``,
``tweet_archive``, ``lang_codes``).  Tests run it and the Spark query on the same tables
and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """The SQL text for one query."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    """Every query that has SQL, by name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
