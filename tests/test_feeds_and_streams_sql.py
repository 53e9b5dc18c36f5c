"""Landing, freshness, point-in-time, staleness, rotation, metrics and streams against reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tickertape.functions.times import start_of_hour, wall_clock
from tickertape.operators import metrics, returns, staging
from tickertape.plans import jobs
from tickertape.plans.pipeline import over_current_fact, over_price_fact, sql_text
from tickertape.streaming import jobs as streams

from conftest import assert_same_rows, data_dir, duck

OVER_LANDED_TABLES = {
    "ingest_raw_bars": (jobs.ingest_raw_bars, jobs.INGEST_RAW_BARS_SQL),
    "source_freshness": (jobs.source_freshness, jobs.SOURCE_FRESHNESS_SQL),
    "freshness_by_ticker": (jobs.freshness_by_ticker, jobs.FRESHNESS_BY_TICKER_SQL),
    "bars_as_of_load_time": (jobs.bars_as_of_load_time, jobs.BARS_AS_OF_LOAD_TIME_SQL),
    "stale_tickers_report": (jobs.stale_tickers_report, jobs.STALE_TICKERS_REPORT_SQL),
    "stream_ingest_bars": (jobs.stream_ingest_bars, staging.STAGED_BARS_SQL),
    "stream_latest_bar_per_ticker": (jobs.stream_latest_bar_per_ticker, streams.STREAM_LATEST_BAR_PER_TICKER_SQL),
    "stream_load_volume_hourly": (jobs.stream_load_volume_hourly, streams.STREAM_LOAD_VOLUME_HOURLY_SQL),
    "stream_batch_quality_counts": (jobs.stream_batch_quality_counts, streams.STREAM_BATCH_QUALITY_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(OVER_LANDED_TABLES))
def test_over_landed_tables(spark, folder, name):
    job, sql = OVER_LANDED_TABLES[name]
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d, sql))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_bar_metrics(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.bar_metrics(spark, d), duck(d, over_price_fact(metrics.BAR_METRICS_SQL)))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sector_rotation_monthly(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.sector_rotation_monthly(spark, d),
                     duck(d, over_current_fact(returns.SECTOR_ROTATION_MONTHLY_SQL)))


def test_ingest_twice_gives_the_same_table(spark):
    d = data_dir("odd")
    first = jobs.ingest_raw_bars(spark, d).count()
    second = jobs.ingest_raw_bars(spark, d).count()
    assert first == second == spark.read.parquet(f"{d}/bar_feed.parquet").count()


def test_stream_current_bars(spark):
    d = data_dir("odd")
    assert_same_rows(jobs.stream_current_bars(spark, d), duck(d, sql_text("current_bars")))


def test_current_bars_by_month(spark):
    d = data_dir("odd")
    want = f"SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start FROM ({sql_text('current_bars')}) AS bars"
    assert_same_rows(jobs.current_bars_by_month(spark, d), duck(d, want))


def test_stream_current_bars_over_several_files_and_a_restart(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, table, checkpoint = (os.path.join(root, n) for n in ("landing", "table", "checkpoint"))
    # Land the deliveries as four files, streamed one file per micro-batch.
    spark.read.parquet(os.path.join(d, "bar_feed.parquet")).repartition(4).write.parquet(landing)
    first = streams.stream_current_bars(spark, landing, table, checkpoint)
    want = duck(d, sql_text("current_bars"))
    assert_same_rows(first, want)
    again = streams.stream_current_bars(spark, landing, table, checkpoint)
    assert_same_rows(again, want)


@pytest.mark.parametrize("name", sorted(n for n in OVER_LANDED_TABLES if n.startswith("stream")))
def test_streams_read_a_table_of_part_files(spark, name):
    d, root = data_dir("odd"), tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    spark.read.parquet(os.path.join(d, "bar_feed.parquet")).repartition(2).write.parquet(os.path.join(root, "bar_feed.parquet"))
    job, sql = OVER_LANDED_TABLES[name]
    assert_same_rows(job(spark, root), duck(d, sql))


@pytest.mark.parametrize("name", ["source_freshness", "bars_as_of_load_time", "stream_load_volume_hourly"])
def test_load_times_do_not_depend_on_the_session_time_zone(spark, name):
    d, zone = data_dir("odd"), spark.conf.get("spark.sql.session.timeZone")
    job, sql = OVER_LANDED_TABLES[name]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert_same_rows(job(spark, d), duck(d, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hours_that_clocks_skip_stay(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        time = wall_clock(dt.datetime(2027, 3, 14, 2, 30))
        assert spark.range(1).select(start_of_hour(time)).first()[0] == dt.datetime(2027, 3, 14, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_without_an_index_every_ticker_is_compared(spark):
    fact = spark.createDataFrame([("AA", dt.date(2026, 1, 5), 1.5), (None, dt.date(2026, 1, 5), 2.0)],
                                 "ticker string, price_date date, cumulative_return_pct double")
    assert [tuple(r) for r in returns.relative_strength(fact).collect()] == [("AA", dt.date(2026, 1, 5), 1.5, None, None)]
