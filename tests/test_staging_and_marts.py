"""Staging, quarantine and the ticker dimensions against reference SQL, plus the staging round trip."""

from __future__ import annotations

import pytest

from tickertape.operators import staging
from tickertape.plans import jobs
from tickertape.plans.pipeline import QUALITY_REPORT_SQL, over_current_fact, over_price_fact, sql_text

from conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_staged_bars(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.staged_bars(spark, d), duck(d, staging.STAGED_BARS_SQL))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_quarantine_invalid_bars(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.quarantine_invalid_bars(spark, d), duck(d, staging.QUARANTINE_INVALID_BARS_SQL))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_raw_row_is_staged_or_quarantined(spark, folder):
    d = data_dir(folder)
    raw = spark.read.parquet(f"{d}/bar_feed.parquet")
    staged = jobs.staged_bars(spark, d).count()
    quarantined = jobs.quarantine_invalid_bars(spark, d).count()
    assert staged + quarantined == raw.count()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_ticker_dimension(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.ticker_dimension(spark, d), duck(d, over_price_fact(sql_text("ticker_dimension"))))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_current_ticker_dimension(spark, folder):
    d = data_dir(folder)
    sql = over_current_fact(f"WITH fact AS (SELECT * FROM current_fact)\n"
                            f"SELECT * FROM ({sql_text('ticker_dimension')}) AS d")
    assert_same_rows(jobs.current_ticker_dimension(spark, d), duck(d, sql))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_quality_report(spark, folder):
    d = data_dir(folder)
    report = jobs.quality_report(spark, d)
    assert report.count() == 31
    assert_same_rows(report, duck(d, QUALITY_REPORT_SQL))


def test_refresh_marts_reports_the_same_checks(spark):
    d = data_dir("odd")
    assert_same_rows(jobs.refresh_marts(spark, d), duck(d, QUALITY_REPORT_SQL))
