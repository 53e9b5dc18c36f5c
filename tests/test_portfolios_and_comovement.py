"""Portfolios, correlations and factors against reference SQL or numpy, and the data catalogue against counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickertape.operators import portfolios
from tickertape.plans import jobs
from tickertape.plans.pipeline import over_current_fact, over_price_fact, sql_text

from conftest import assert_same_rows, data_dir, duck

QUERIES = {
    "momentum_backtest": (jobs.momentum_backtest, portfolios.MOMENTUM_BACKTEST_SQL),
    "request_portfolio_performance": (jobs.request_portfolio_performance, portfolios.REQUEST_PORTFOLIO_PERFORMANCE_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_against_sql(spark, folder, name):
    job, sql = QUERIES[name]
    assert_same_rows(job(spark, data_dir(folder)), duck(data_dir(folder), over_current_fact(sql)), rel=1e-7)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_market_factors_match_a_decomposition_of_all_series(spark, folder):
    fact = duck(data_dir(folder), over_current_fact(
        "SELECT ticker, price_date, CAST(daily_return_pct AS DOUBLE) AS r FROM current_fact WHERE NOT starts_with(ticker, '^')"))
    wide = fact.dropna(subset=["r"]).pivot(index="price_date", columns="ticker", values="r")
    wide = wide.loc[:, (wide.count() >= 60) & (wide.min() < wide.max())]
    z = ((wide - wide.mean()) / wide.std(ddof=0)).fillna(0).to_numpy()
    _, sizes, directions = np.linalg.svd(z, full_matrices=False)
    found = jobs.market_factors(spark, data_dir(folder)).toPandas()
    assert len(found) == wide.shape[1] * min(5, wide.shape[1])
    for k, rows in found.groupby("factor"):
        expected = directions[k - 1] * np.sign(directions[k - 1][np.argmax(np.abs(directions[k - 1]))])
        assert np.allclose(rows.set_index("ticker")["loading"].reindex(wide.columns), expected, atol=1e-7)
        assert np.allclose(rows["explained_share"], sizes[k - 1] ** 2 / (sizes**2).sum())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_catalog_matches_counts(spark, folder):
    found = jobs.data_catalog(spark, data_dir(folder)).toPandas()
    assert found.groupby("relation").size().to_dict() == {"raw": 9, "staged": 10, "metrics": 17, "fact": 20, "dimension": 18}
    tables = {"raw": "SELECT * FROM bar_feed", "fact": over_price_fact("SELECT * FROM fact"),
              "dimension": over_price_fact(sql_text("ticker_dimension"))}
    for relation, sql in tables.items():
        table = duck(data_dir(folder), sql)
        rows = found[found["relation"] == relation].sort_values("position")
        assert rows["column_name"].to_list() == list(table.columns)
        for row in rows.itertuples():
            c = row.column_name
            counts = duck(data_dir(folder), f'SELECT count(*) AS n, count(*) - count("{c}") AS gaps, count(DISTINCT "{c}") AS kinds FROM ({sql}) AS t').iloc[0]
            assert (row.rows, row.nulls) == (counts["n"], counts["gaps"])
            assert abs(row.distinct_values - counts["kinds"]) <= max(1, 0.05 * counts["kinds"])
            values = table[c].dropna()
            if not pd.isna(row.number_max):
                assert (row.number_min, row.number_max) == (float(values.min()), float(values.max()))
            if not pd.isna(row.time_max):
                assert (row.time_min, row.time_max) == (pd.Timestamp(values.min()), pd.Timestamp(values.max()))
            if not pd.isna(row.max_length):
                assert row.max_length == values.str.len().max()


def test_catalog_of_odd_columns(spark):
    df = spark.range(3).select(F.lit(float("nan")).alias("a.b"), F.lit(None).cast("date").alias("d"), F.lit(True).alias("t"))
    rows = {r.column_name: r for r in jobs.catalog.data_catalog({"x": df}).collect()}
    assert rows["a.b"].number_max is None and rows["a.b"].nulls == 0 and rows["a.b"].distinct_values == 1
    assert rows["d"].time_max is None and rows["d"].nulls == 3 and rows["d"].distinct_values == 0
    assert rows["t"].data_type == "boolean"
