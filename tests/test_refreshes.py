"""Repairs, histories and stored refreshes against reference SQL, reruns and stopped runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import pytest
from pyspark.sql import functions as F

from tickertape.operators import history, repairs
from tickertape.plans import jobs, pipeline

from conftest import assert_same_rows, data_dir, duck

QUERIES = {
    "repair_ticker_symbols": (jobs.repair_ticker_symbols, repairs.REPAIR_TICKER_SYMBOLS_SQL),
    "bar_version_history": (jobs.bar_version_history, history.BAR_VERSION_HISTORY_SQL),
    "fact_change_feed": (jobs.fact_change_feed, jobs.FACT_CHANGE_FEED_SQL),
    "apply_new_loads": (jobs.apply_new_loads, jobs.APPLY_NEW_LOADS_SQL),
    "publish_checked_marts": (jobs.publish_checked_marts, jobs.PUBLISH_CHECKED_MARTS_SQL),
}


def as_text(df):
    """Lists as text, to compare them with DuckDB's."""
    return df.withColumns({c: F.concat_ws(",", c) for c, kind in df.dtypes if kind.startswith("array")})


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_against_sql(spark, folder, name):
    job, sql = QUERIES[name]
    expected = duck(data_dir(folder), sql)
    if "changed_columns" in expected:
        expected["changed_columns"] = [",".join(c) if isinstance(c, Iterable) else "" for c in expected["changed_columns"]]
    assert_same_rows(as_text(job(spark, data_dir(folder))), expected)


def bars(df):
    return sorted(map(str, df.collect()))


def test_versions_reproduce_the_bars_of_any_time(spark):
    raw = jobs._raw(spark, data_dir("odd"))
    versions = history.bar_version_history(raw).cache()
    for day in (dt.datetime(2026, 11, 3), jobs.HISTORY_AS_OF, dt.datetime(2027, 1, 9)):
        at = F.lit(str(day)).cast("timestamp_ntz")
        known = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        columns = ["ticker", "date", "open", "high", "low", "close", "volume"]
        assert bars(known.select(columns)) == bars(jobs.current.bars_as_of(raw, day).select(columns))


def test_changes_turn_the_old_fact_into_the_new_one(spark):
    d = data_dir("odd")
    raw = jobs._raw(spark, d)
    before = {(r.ticker, r.price_date): r for r in pipeline.current_fact(history.known_bars(raw, jobs.LAST_REFRESH)).collect()}
    for r in jobs.fact_change_feed(spark, d).collect():
        if r.change == "removed":
            del before[r.ticker, r.price_date]
        else:
            assert ((r.ticker, r.price_date) in before) == (r.change == "changed")
            before[r.ticker, r.price_date] = r[2:]
    assert sorted(map(str, map(tuple, before.values()))) == sorted(str(tuple(r)) for r in pipeline.current_fact(raw).collect())


@pytest.mark.parametrize("cutoff", [dt.date(2019, 1, 1), dt.date(2020, 3, 2), dt.date(2024, 5, 17), dt.date(2026, 12, 30)])
def test_rows_after_a_date_equal_those_of_a_full_rebuild(spark, cutoff):
    raw = jobs._raw(spark, data_dir("odd"))
    full = duck(data_dir("odd"), f"SELECT * FROM ({pipeline.sql_text('price_fact')}) AS fact WHERE price_date > DATE '{cutoff}'")
    assert_same_rows(pipeline.fact_after(raw, cutoff), full)


def test_a_refresh_reads_only_the_end_of_each_series(spark):
    staged = pipeline.staged_bars(jobs._raw(spark, data_dir("sf0.001")))
    needed = pipeline.bars_needed_after(staged, jobs.INCREMENTAL_CUTOFF)
    later = staged.where(F.col("price_date") > F.lit(jobs.INCREMENTAL_CUTOFF)).count()
    assert later < needed.count() <= later + 91 * staged.select("ticker").distinct().count() < staged.count()
