"""Every query with SQL gives the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest
from compare import difference, duckdb_connection, duckdb_rows, spark_rows
from frames import tables

from tweetflow.plans import queries
from tweetflow.plans.sql import all_sql

SQL = all_sql()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, dataset, name):
    folder = tables(dataset)
    expected = duckdb_rows(duckdb_connection(folder), SQL[name])
    got = spark_rows(getattr(queries, name)(spark, folder))
    diff = difference(got, expected)
    assert diff is None, diff
