"""Helpers to compare a Spark result with the rows DuckDB returns for the same SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["tweet_lines", "tweet_archive", "lang_codes"]


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the stored tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, Counter(tuple(normalize(v) for v in row) for row in rel.fetchall())


def difference(spark_result, duck_result, limit: int = 5) -> str | None:
    """None when both results hold the same columns and rows; otherwise a short report."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    if s_rows == d_rows:
        return None
    only_s = list((s_rows - d_rows).elements())[:limit]
    only_d = list((d_rows - s_rows).elements())[:limit]
    return (
        f"rows differ: spark={sum(s_rows.values())} duckdb={sum(d_rows.values())}\n"
        f"  only in spark: {only_s}\n  only in duckdb: {only_d}"
    )
