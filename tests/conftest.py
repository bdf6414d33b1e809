"""Shared fixtures: one local Spark session, the table folders, and a helper
that compares a Spark result with check SQL run in DuckDB."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ["bid_log", "impression_log", "install_log", "app_event_log", "advertisers", "apps",
          "campaigns", "campaign_snapshots", "crm_campaigns", "crm_opportunities"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[4]")
        .appName("adfunnel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adfunnel-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    """Nested values as plain dicts and lists (Spark gives Rows, DuckDB dicts)."""
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


def _norm(v):
    v = _plain(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def assert_same_rows(spark_df, duck_cols, duck_rows, rel=1e-9):
    """Same columns (in order) and the same bag of rows, doubles compared with
    a relative tolerance."""
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = [tuple(r) for r in spark_df.collect()]
    exp = [tuple(r) for r in duck_rows]
    assert len(got) == len(exp), (len(got), len(exp))
    got_s = sorted(got, key=lambda r: _key([_norm(v) for v in r]))
    exp_s = sorted(exp, key=lambda r: _key([_norm(v) for v in r]))
    for g, e in zip(got_s, exp_s):
        for name, a, b in zip(duck_cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (name, g, e)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (name, g, e)
            else:
                a, b = _plain(a), _plain(b)
                if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
                    a, b = str(a)[:10] if a is not None else None, str(b)[:10] if b is not None else None
                assert a == b, (name, g, e)
