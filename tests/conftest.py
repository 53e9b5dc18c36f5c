"""Shared fixtures: a local Spark session, test-data folders and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import DateType

TABLES = ["bar_feed", "ticker_reference", "load_batches", "trading_calendar", "dashboard_requests"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tests-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", f"{scratch}/shared")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def data_dir(name: str) -> str:
    """A folder of landed tables: sf0.001, sf0.01, sf0.1, or odd (nulls, repeats, repeated keys)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB with every landed table registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Spark result equals the reference rows as a multiset, floats to a relative tolerance."""
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    expected = expected.copy()
    for field in spark_df.schema.fields:
        if isinstance(field.dataType, DateType):
            expected[field.name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in expected[field.name]]
    got = _rows(spark_df.toPandas(), columns)
    want = _rows(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
