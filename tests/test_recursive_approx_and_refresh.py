"""Recursive averages against row-by-row loops, approximate answers against exact ones,
and the incremental refresh against a full rebuild."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest

from tickertape.plans import jobs
from tickertape.plans.incremental import replace_after
from tickertape.plans.pipeline import build_fact, over_current_fact
from tickertape.sources import months
from tickertape.sources.months import read_months, replace_months

from conftest import assert_same_rows, data_dir, duck

CURRENT_CLOSES = "SELECT ticker, price_date, CAST(close_price AS DOUBLE) AS close FROM current_fact"


def _series(folder: str) -> dict[str, pd.DataFrame]:
    rows = duck(data_dir(folder), over_current_fact(CURRENT_CLOSES)).sort_values(["ticker", "price_date"])
    return {t: g.reset_index(drop=True) for t, g in rows.groupby("ticker", sort=False)}


def _ema(values: list[float], span: int) -> list[float]:
    alpha = 2 / (span + 1)
    out, e = [], None
    for x in values:
        e = x if e is None else alpha * x + (1 - alpha) * e
        out.append(e)
    return out


def _close(a, b) -> bool:
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or math.isnan(a)) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_exponential_moving_averages_match_a_loop(spark, folder):
    expected = {}
    for t, g in _series(folder).items():
        closes = g["close"].tolist()
        e12, e26 = _ema(closes, 12), _ema(closes, 26)
        macd = [a - b for a, b in zip(e12, e26)]
        sig = _ema(macd, 9)
        for d, a, b, m, s in zip(g["price_date"], e12, e26, macd, sig):
            expected[(t, pd.Timestamp(d).date())] = (a, b, m, s, m - s)
    got = jobs.exponential_moving_averages(spark, data_dir(folder)).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r.ticker, r.price_date)]
        for a, b in zip((r.ema_12, r.ema_26, r.macd, r.signal_9, r.histogram), want):
            assert _close(a, b), (r, want)


def _rsi(closes: list[float], n: int = 14) -> list[tuple]:
    out = [(None, None, None)]
    gains, losses, ag, al = [], [], None, None
    for i in range(1, len(closes)):
        change = closes[i] - closes[i - 1]
        g, l = max(change, 0.0), max(-change, 0.0)
        gains.append(g)
        losses.append(l)
        if len(gains) < n:
            out.append((None, None, None))
            continue
        if len(gains) == n:
            ag, al = sum(gains) / n, sum(losses) / n
        else:
            ag, al = ((n - 1) * ag + g) / n, ((n - 1) * al + l) / n
        rsi = (100.0 if ag > 0 else 50.0) if al == 0 else 100 - 100 / (1 + ag / al)
        out.append((ag, al, rsi))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_rsi_matches_a_loop(spark, folder):
    expected = {}
    for t, g in _series(folder).items():
        for d, v in zip(g["price_date"], _rsi(g["close"].tolist())):
            expected[(t, pd.Timestamp(d).date())] = v
    got = jobs.rsi_14(spark, data_dir(folder)).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r.ticker, r.price_date)]
        for a, b in zip((r.avg_gain, r.avg_loss, r.rsi), want):
            assert _close(a, b), (r, want)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_approx_return_quantiles_within_the_rank_error(spark, folder):
    returns = duck(data_dir(folder), over_current_fact(
        "SELECT ticker, CAST(daily_return_pct AS DOUBLE) AS r FROM current_fact WHERE daily_return_pct IS NOT NULL"))
    by_ticker = {t: sorted(g["r"].tolist()) for t, g in returns.groupby("ticker")}
    got = jobs.approx_return_quantiles(spark, data_dir(folder)).collect()
    assert {r.ticker for r in got} == set(by_ticker)
    for r in got:
        values = by_ticker[r.ticker]
        n = len(values)
        assert r.observations == n
        for p, v in zip((0.01, 0.05, 0.50, 0.95, 0.99), (r.p01, r.p05, r.p50, r.p95, r.p99)):
            v = float(v)
            assert v in values
            below = sum(1 for x in values if x < v) / n
            upto = sum(1 for x in values if x <= v) / n
            assert below - 0.01 <= p <= upto + 0.01, (r.ticker, p, v, below, upto)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_approx_distinct_tickers_within_the_error(spark, folder):
    exact = duck(data_dir(folder), """
        SELECT date, count(DISTINCT ticker) AS n FROM bar_feed
        WHERE close IS NOT NULL AND NOT isnan(close) AND volume > 0 AND ticker IS NOT NULL AND date IS NOT NULL
        GROUP BY date""")
    want = {pd.Timestamp(d).date(): n for d, n in zip(exact["date"], exact["n"])}
    got = {r.date: r.approx_tickers for r in jobs.approx_distinct_tickers_per_day(spark, data_dir(folder)).collect()}
    assert set(got) == set(want)
    errors = [abs(got[d] - want[d]) / want[d] for d in want]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_incremental_refresh_equals_a_full_rebuild(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.incremental_fact_refresh(spark, d), duck(d, jobs.INCREMENTAL_FACT_REFRESH_SQL))


def test_refresh_rerun_keeps_earlier_rows_and_stores_later_rows_once(spark):
    d = data_dir("odd")
    raw = spark.read.parquet(os.path.join(d, "bar_feed.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="refresh-", dir="/tmp"), "fact")
    cutoff = dt.date(2026, 7, 1)
    full = build_fact(raw)
    stored = lambda: read_months(spark, target, full.schema)
    earlier = lambda: sorted(map(tuple, stored().where(f"price_date <= DATE '{cutoff}'").collect()), key=repr)
    replace_after(spark, raw, target, cutoff)
    before = earlier()
    replace_after(spark, raw, target, cutoff)
    assert stored().exceptAll(full).count() == 0
    assert full.exceptAll(stored()).count() == 0
    assert before == earlier()


def test_refresh_drops_months_that_left_the_raw_bars(spark):
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "bar_feed.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="refresh-", dir="/tmp"), "fact")
    cutoff = dt.date(2026, 7, 1)
    assert replace_after(spark, raw, target, cutoff).where("price_date >= DATE '2026-12-01'").count() > 0
    shorter = raw.where("date < DATE '2026-12-01'")
    got, want = replace_after(spark, shorter, target, cutoff), build_fact(shorter).where(f"price_date > DATE '{cutoff}'")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_a_write_that_stops_half_way_changes_nothing(spark, monkeypatch):
    table = os.path.join(tempfile.mkdtemp(prefix="months-", dir="/tmp"), "table")
    rows = lambda *r: spark.createDataFrame([(dt.date(2026, m, d) if m else None, v) for m, d, v in r], "day date, v int")
    stored = lambda: sorted((r.v for r in read_months(spark, table, rows((1, 1, 1)).schema).collect()))
    replace_months(rows((1, 5, 1), (2, 5, 2), (None, None, 3)), table, "day", lambda month: True)
    assert stored() == [1, 2, 3]
    with monkeypatch.context() as stopped:
        stopped.setattr(months, "stored_months", lambda *_: 1 / 0)  # after the rows, before the index
        with pytest.raises(ZeroDivisionError):
            replace_months(rows((2, 6, 9)), table, "day", lambda month: month >= "2026-02-01")
    os.makedirs(os.path.join(table, "index", "v00000002"))  # an index whose write stopped
    assert stored() == [1, 2, 3]
    replace_months(rows((2, 6, 9)), table, "day", lambda month: month >= "2026-02-01")
    assert stored() == [1, 3, 9]
