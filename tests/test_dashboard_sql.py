"""Dashboard queries against their reference SQL over the price fact, and the extract's order."""

from __future__ import annotations

import pytest
from tickertape.plans import jobs
from tickertape.plans.pipeline import sql_text

from conftest import data_dir


def test_date_bounds_read_only_what_they_need(spark):
    plan = jobs.dashboard_date_bounds(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Join" not in plan


def test_unused_metrics_are_not_computed(spark):
    plan = jobs.weekly_bars(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan


def _null_last(v):
    return (v is None, v if v is not None else 0)


def test_fact_extract_is_sorted_by_date_then_ticker(spark):
    rows = jobs.dashboard_fact_load(spark, data_dir("odd")).select("price_date", "ticker").collect()
    keys = [(_null_last(r.price_date), (r.ticker is None, r.ticker or "")) for r in rows]
    assert keys == sorted(keys)


def test_ticker_list_is_sorted_by_code_point(spark):
    tickers = [r.ticker for r in jobs.dashboard_ticker_list(spark, data_dir("odd")).collect()]
    assert tickers == sorted(tickers)
