"""Shared fixtures: one local Spark session and DuckDB views over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from staylens.plans.session import RECOMMENDED_CONF
from staylens.sources.schemas import SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="staylens-tests-")
    builder = SparkSession.builder.master("local[4]").appName("staylens-tests")
    conf = {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}",
    }
    for k, v in conf.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        if os.path.exists(f"{folder}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if v is None:
        return ("", "")
    return ("s", v)


def _sort_key(row):
    return tuple((0,) if v[0] == "" else (1, v) for v in row)


def same_rows(actual, expected, tol: float = 1e-9) -> None:
    """Assert two row lists are equal as multisets, numbers compared with a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if va[0] == "n" and ve[0] == "n":
                assert math.isclose(va[1], ve[1], rel_tol=tol, abs_tol=tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def compare_with_sql(spark_df, sql: str, folder: str) -> None:
    """Run ``sql`` in DuckDB over ``folder`` and compare with the Spark result."""
    expected = duck(folder).execute(sql).fetchall()
    actual = [tuple(r) for r in spark_df.collect()]
    same_rows(actual, expected)
