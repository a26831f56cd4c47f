"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from tidelog.session import build_session

TABLES = ["customer_events", "order_events", "login_events", "customer_store", "login_count_store",
          "offset_commits"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tidelog-tests-")
    s = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work,
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.sql(sql)
    return rel.columns, norm_rows(rel.fetchall())


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df)
    if got != expected:
        got_set, expected_set = set(got), set(expected)
        missing = [r for r in expected if r not in got_set][:5]
        extra = [r for r in got if r not in expected_set][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")


def make_log(spark, rows, topic: str, partition: int = 0):
    """A log DataFrame from (offset, seconds, key, value) rows; key and value are
    str (UTF-8 encoded), bytes, or None."""
    from tidelog.schemas import ENVELOPE

    def enc(v):
        if v is None or isinstance(v, (bytes, bytearray)):
            return v
        return v.encode("utf-8")

    data = [(enc(k), enc(v), topic, partition, off, dt.datetime.fromtimestamp(t, dt.timezone.utc), 0)
            for off, t, k, v in rows]
    return spark.createDataFrame(data, ENVELOPE)


def write_tables(folder: str, **tables) -> str:
    """Write DataFrames as `<name>.parquet` folders inside `folder` (a data folder)."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
