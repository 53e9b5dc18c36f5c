"""Returns of groups of tickers: the momentum signal tested, and each request's tickers together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.operators.dashboard import month_number, request_months
from tickertape.operators.returns import benchmark_ticker, is_index

TRADING_DAYS = 252


def growth(r: str) -> Column:
    """The factor by which a percentage return changes a level; 1 without a return."""
    return F.coalesce(1 + F.col(r) / 100, F.lit(1.0))


def momentum_backtest(fact: DataFrame, held_signal: str = "above_ma30", base: float = 100.0) -> DataFrame:
    """Daily returns and growth of holding the stocks whose previous bar had the signal, against all.

    A date's own signal never decides that date. Both levels compound in one window over a table
    with one row per date, which the calendar bounds.
    """
    r = F.col("daily_return_pct").cast("double")
    before = F.lag("momentum_signal").over(Window.partitionBy("ticker").orderBy("price_date"))
    rows = fact.where(~is_index()).select("price_date", r.alias("r"), (before == held_signal).alias("_signal"))
    held = F.when(F.col("_signal"), F.col("r"))
    daily = rows.groupBy("price_date").agg(
        F.count(held).alias("held"), F.coalesce(F.avg(held), F.lit(0.0)).alias("strategy_return_pct"), F.avg("r").alias("market_return_pct"))
    upto = Window.orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = lambda c: F.lit(base) * F.product(growth(c)).over(upto)
    return daily.select("*", level("strategy_return_pct").alias("strategy_level"), level("market_return_pct").alias("market_level"))


def request_daily_returns(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """request_id, price_date, r: the mean return of each request's tickers on each day in its range.

    Requests for every ticker share one mean per date, so that none of them reads all bars. Those
    means, which the calendar bounds, go to every task, and the months of the requests to none but their own.
    """
    listed, everyone = request_months(requests, fact)
    r = F.col("daily_return_pct").cast("double")
    rows = fact.where(F.col("ticker").isNotNull() & r.isNotNull()).select("ticker", "price_date", r.alias("r"), month_number(F.col("price_date")).alias("_m"))
    market = rows.groupBy("price_date", "_m").agg(F.avg("r").alias("r"))
    in_range = F.col("price_date").between(F.col("_start"), F.col("_end"))
    own = listed.join(rows, ["ticker", "_m"]).where(in_range).groupBy("request_id", "price_date").agg(F.avg("r").alias("r"))
    return own.unionByName(everyone.join(F.broadcast(market), "_m").where(in_range).select("request_id", "price_date", "r"))


def request_portfolio_performance(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """Return, volatility and worst fall of each request's tickers held in equal parts, and the benchmark's return."""
    bench = fact.where((F.col("ticker") == benchmark_ticker(fact)) & F.col("daily_return_pct").isNotNull())
    # One row per date, which the calendar bounds.
    bench = F.broadcast(bench.select("price_date", F.col("daily_return_pct").cast("double").alias("b")))
    upto = Window.partitionBy("request_id").orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = request_daily_returns(fact, requests).join(bench, "price_date", "left").withColumn("level", 100 * F.product(growth("r")).over(upto))
    peak = F.greatest(F.max("level").over(upto), F.lit(100.0))
    falls = levels.withColumn("fall", 100 * (peak - F.col("level")) / peak)
    per = falls.groupBy("request_id").agg(
        F.count("*").alias("_days"), (F.max_by("level", "price_date") - 100).alias("total_return_pct"),
        F.when(F.count("*") >= 2, F.stddev_samp("r") * float(TRADING_DAYS) ** 0.5).alias("annual_volatility_pct"),
        F.max("fall").alias("max_drawdown_pct"),
        F.when(F.count("b") > 0, 100 * F.product(growth("b")) - 100).alias("benchmark_return_pct"))
    return requests.select("request_id").join(per, "request_id", "left").select(
        "request_id", F.coalesce("_days", F.lit(0)).cast("long").alias("days"),
        "total_return_pct", "annual_volatility_pct", "max_drawdown_pct", "benchmark_return_pct")


# Reference SQL over current_fact and dashboard_requests.
MOMENTUM_BACKTEST_SQL = """
WITH signalled AS (
    SELECT price_date, CAST(daily_return_pct AS DOUBLE) AS r,
           lag(momentum_signal) OVER (PARTITION BY ticker ORDER BY price_date) = 'above_ma30' AS is_held
    FROM current_fact WHERE NOT starts_with(ticker, '^')
),
daily AS (
    SELECT price_date, count(r) FILTER (WHERE is_held) AS held,
           coalesce(avg(r) FILTER (WHERE is_held), 0) AS strategy_return_pct, avg(r) AS market_return_pct
    FROM signalled GROUP BY price_date
)
SELECT *, 100 * product(1 + strategy_return_pct / 100) OVER w AS strategy_level,
       100 * product(1 + coalesce(market_return_pct, 0) / 100) OVER w AS market_level
FROM daily WINDOW w AS (ORDER BY price_date)
"""

REQUEST_PORTFOLIO_PERFORMANCE_SQL = """
WITH bounds AS (SELECT min(price_date) AS lo, max(price_date) AS hi FROM current_fact),
bench AS (
    SELECT price_date, CAST(daily_return_pct AS DOUBLE) AS b FROM current_fact
    WHERE daily_return_pct IS NOT NULL AND ticker = (
        SELECT ticker FROM current_fact WHERE starts_with(ticker, '^') GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1)
),
days AS (
    SELECT r.request_id, f.price_date, avg(CAST(f.daily_return_pct AS DOUBLE)) AS r
    FROM dashboard_requests AS r CROSS JOIN bounds AS x JOIN current_fact AS f
      ON (r.tickers IS NULL OR list_contains(r.tickers, f.ticker))
     AND f.price_date BETWEEN coalesce(r.start_date, x.lo) AND coalesce(r.end_date, x.hi)
    WHERE f.daily_return_pct IS NOT NULL
    GROUP BY r.request_id, f.price_date
),
levels AS (
    SELECT d.*, b.b, 100 * product(1 + r / 100) OVER (PARTITION BY request_id ORDER BY d.price_date) AS level
    FROM days AS d LEFT JOIN bench AS b ON b.price_date = d.price_date
),
peaks AS (SELECT *, greatest(100, max(level) OVER (PARTITION BY request_id ORDER BY price_date)) AS peak FROM levels)
SELECT q.request_id, count(p.r) AS days, arg_max(level, p.price_date) - 100 AS total_return_pct,
       sqrt(252) * stddev_samp(r) AS annual_volatility_pct, max(100 * (peak - level) / peak) AS max_drawdown_pct,
       CASE WHEN count(b) > 0 THEN 100 * product(1 + b / 100) - 100 END AS benchmark_return_pct
FROM dashboard_requests AS q LEFT JOIN peaks AS p ON p.request_id = q.request_id
GROUP BY q.request_id
"""
