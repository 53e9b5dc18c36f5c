"""Jobs whose cost must grow with their input: what their plans avoid, and the rows that this once broke."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.operators import catalog, current, learning, metrics, portfolios, returns, technicals
from tickertape.plans import jobs
from tickertape.sources.tables import DASHBOARD_REQUESTS, RAW_BARS
from tickertape.streaming import jobs as streams

from conftest import data_dir, duck

DAY = dt.date(2026, 1, 5)


def plan_of(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def daily_returns(spark, **by_ticker: list[float]) -> DataFrame:
    rows = [(t.replace("INDEX", "^X"), DAY + dt.timedelta(i), Decimal(str(r))) for t, all_ in by_ticker.items() for i, r in enumerate(all_)]
    return spark.createDataFrame(rows, "ticker string, price_date date, daily_return_pct decimal(18,2)")


def one_request(spark) -> DataFrame:
    return spark.createDataFrame([(1, dt.datetime(2026, 9, 1), ["AA", "BB"], None, None, None)], DASHBOARD_REQUESTS)


@pytest.fixture(scope="module")
def fact(spark):
    """A few bars of two tickers with the columns of the fact, made up for these tests."""
    bars = spark.range(20).select(F.when(F.col("id") % 2 == 0, "AA").otherwise("BB").alias("ticker"), F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("price_date"))
    price = lambda c: F.lit(Decimal("10.00")).cast("decimal(18,2)").alias(c)
    return bars.select("*", *[price(c) for c in ("close_price", "high_price", "low_price", "ma_7", "ma_30", "ma_90", "daily_return_pct", "cumulative_return_pct", "price_vs_ma30", "price_range")],
                       F.lit(5).cast("long").alias("volume"), F.lit(5).cast("long").alias("avg_volume_30"), F.lit("at_ma30").alias("momentum_signal"), F.lit(1).alias("_seq"))


def test_a_ticker_whose_returns_never_change_has_no_correlation(spark):
    moving = [0.5, -1.0, 2.0, 0.25] * 16
    rows = daily_returns(spark, INDEX=moving, FLAT=[0.0] * 64, SAME=moving)
    found = {r.ticker: (r.beta, r.correlation) for r in returns.beta_to_benchmark(rows).collect()}
    assert found["FLAT"] == (0.0, None) and found["SAME"] == pytest.approx((1.0, 1.0))


def test_rolling_correlation_passes_over_equal_returns(spark):
    moving = [0.5, 0.5, 2.0, 0.25] * 8
    rows = returns.rolling_benchmark_correlation(daily_returns(spark, INDEX=moving, FLAT=[0.0] * 32, SAME=moving), 30).collect()
    assert {r.correlation for r in rows if r.ticker == "FLAT"} == {None}
    assert [r.correlation for r in rows if r.ticker == "SAME" and r.pairs >= 20] == pytest.approx([1.0] * 13)


def test_requests_for_every_ticker_do_not_pass_through_the_driver(spark, fact):
    plan = plan_of(portfolios.request_daily_returns(fact, one_request(spark)))
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_a_backlog_of_files_is_merged_once(spark, monkeypatch):
    root, merged = tempfile.mkdtemp(prefix="backlog-", dir="/tmp"), []
    spark.read.parquet(os.path.join(data_dir("odd"), "bar_feed.parquet")).repartition(4).write.parquet(os.path.join(root, "bar_feed.parquet"))
    merge = streams.merge_into
    monkeypatch.setattr(streams, "merge_into", lambda *a: merged.append(1) or merge(*a))
    jobs.stream_current_bars(spark, root)
    assert len(merged) == 1


def test_a_range_of_a_year_keeps_no_frame_of_a_year(fact):
    assert "RowFrame, -251, currentrow" not in plan_of(technicals.fifty_two_week_range(fact))


def test_streaks_sort_bars_once(fact):
    assert plan_of(technicals.momentum_streaks(fact)).count(" Sort ") == 1


@pytest.mark.parametrize("report", [current.duplicate_bars_report, current.restatement_audit])
def test_bars_delivered_once_are_left_out_before_counting(spark, report):
    plan = plan_of(report(spark.createDataFrame([], RAW_BARS).union(spark.read.schema(RAW_BARS).parquet(os.path.join(data_dir("odd"), "bar_feed.parquet")))))
    assert 0 < plan.index("Expand") < plan.index("Window")


def test_the_classifier_computes_its_features_once(fact):
    up_and_down = fact.withColumn("daily_return_pct", F.when(F.dayofmonth("price_date") % 3 == 0, F.lit(1)).otherwise(-1).cast("decimal(18,2)"))
    assert "Window" not in plan_of(learning.return_direction_classifier(up_and_down, DAY + dt.timedelta(15)))


def test_trailing_means_come_from_running_sums(spark):
    """Closes are NULL where the price was too large for its type; the last eight bars have none."""
    closes = [None if i % 11 == 0 or i >= 112 else Decimal(i * 37 % 1000) / 100 for i in range(120)]
    bars = spark.createDataFrame([("AA", DAY + dt.timedelta(i), c, i + 1) for i, c in enumerate(closes)],
                                 "ticker string, price_date date, close_price decimal(18,2), volume long")
    missing = [F.lit(None).cast("decimal(18,2)").alias(c) for c in ("open_price", "high_price", "low_price", "price_range", "mid_price")]
    found = metrics.bar_metrics_by_ticker(bars.select("*", *missing, F.lit(None).cast("timestamp_ntz").alias("loaded_at")), [F.col("price_date").asc()])
    assert not re.search(r"RowFrame, -\d+, currentrow", plan_of(found))

    def mean(i: int, n: int) -> Decimal | None:
        frame = closes[max(0, i - n + 1):i + 1]
        there = [c for c in frame if c is not None]
        return (sum(there) / len(frame)).quantize(Decimal("0.01"), ROUND_HALF_UP) if there else None

    rows = found.orderBy("price_date").collect()
    assert [(r.ma_7, r.ma_30, r.ma_90) for r in rows] == [(mean(i, 7), mean(i, 30), mean(i, 90)) for i in range(120)]
    assert rows[-1].ma_7 is None and rows[-1].avg_volume_30 == 106


def test_columns_of_a_part_are_profiled_with_its_whole(spark, fact):
    listed = catalog.data_catalog({"fact": fact}, parts={"prices": ("fact", ["close_price", "ticker"])})
    assert plan_of(listed).count("Range (") == 1
    alone = catalog.data_catalog({"prices": fact.select("close_price", "ticker")})
    assert sorted(listed.where("relation = 'prices'").collect()) == sorted(alone.collect())
    assert {r.column_name: r.distinct_values for r in alone.collect()} == {"close_price": 1, "ticker": 2}
