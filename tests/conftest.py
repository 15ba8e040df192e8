from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "events_raw",
    "pull_events",
    "lake_lines",
    "lake_objects",
    "archive_hours",
    "task_runs",
    "event_kinds",
    "events",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="eventlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("eventlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{work}/warehouse")
        # A non-UTC session zone: results must not depend on it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_factory():
    cons = {}

    def get(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for name in TABLES:
                path = os.path.join(folder, f"{name}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
            cons[folder] = con
        return cons[folder]

    return get


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    """Rows of a Spark result, with timestamps as naive UTC datetimes."""
    out = []
    for row in df.toArrow().to_pylist():
        out.append(tuple(_norm(row[c]) for c in df.columns))
    return out


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(r):
    def one(x):
        if x is None:
            return (0, "", 0)
        if isinstance(x, tuple):
            return (1, "tuple", tuple(one(y) for y in x))
        return (1, type(x).__name__, x)

    return tuple(one(x) for x in r)


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, e)
            else:
                assert x == y, (a, e)


__all__ = ["assert_same_rows", "spark_rows", "duck_rows", "data_dir", "date"]
