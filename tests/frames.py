"""Stored tables and small frames that the tests share."""

from __future__ import annotations

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one test data set, such as ``sf0.001`` or ``odd``."""
    return os.path.join(DATA_DIR, name)


def lines_frame(spark, values):
    """An archive of raw lines, one shard, numbered from 1."""
    rows = [("shard-a", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "shard string, line_no bigint, value string")
