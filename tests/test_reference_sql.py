"""Each query against its reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from tickertape.operators import current
from tickertape.plans import jobs
from tickertape.plans.pipeline import over_current_fact, sql_text

from conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_current_bars(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.upsert_current_bars(spark, d), duck(d, sql_text("current_bars")))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_current_price_fact(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.current_price_fact(spark, d), duck(d, over_current_fact("SELECT * FROM current_fact")))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_price_fact(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.price_fact(spark, d), duck(d, sql_text("price_fact")))
