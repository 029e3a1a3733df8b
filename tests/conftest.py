"""Shared fixtures: one local Spark session and DuckDB comparisons over the same tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["book_rows", "user_rows", "rating_rows", "wh_books", "wh_users", "wh_ratings",
          "landing_files", "dataset_specs"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("shelfline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(df, expected_rows, columns=None):
    if columns is not None:
        assert df.columns == columns
    got = bag(tuple(r) for r in df.collect())
    want = bag(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}")
