"""Resampled bars, period returns, market and sector aggregates, risk and benchmark measures.

All inputs are current-fact rows (one valid bar per ticker and date). Groups
are per ticker, per date or per sector and aggregate map-side before the
shuffle. The benchmark series has one row per date, a size bounded by the
calendar, so it is broadcast to every ticker's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.numeric import PRICE, percent_change
from tickertape.operators.audits import strip_space

INDEX_PREFIX = "^"


def is_index(ticker: str | Column = "ticker") -> Column:
    t = F.col(ticker) if isinstance(ticker, str) else ticker
    return t.startswith(INDEX_PREFIX)


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def resample_bars(fact: DataFrame, period: str, label: str) -> DataFrame:
    """OHLCV bars per ticker and period ('week' starts on Monday, 'month' on the 1st)."""
    start = F.trunc("price_date", period).alias(label)
    return fact.groupBy("ticker", start).agg(
        F.min_by("open_price", "price_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "price_date").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"))


def weekly_bars(fact: DataFrame) -> DataFrame:
    return resample_bars(fact, "week", "week_start")


def monthly_bars(fact: DataFrame) -> DataFrame:
    return resample_bars(fact, "month", "month_start")


def monthly_returns(fact: DataFrame) -> DataFrame:
    """Month-end close against the previous month that has bars."""
    months = fact.groupBy("ticker", F.trunc("price_date", "month").alias("month_start")).agg(
        F.max_by("close_price", "price_date").alias("month_close"))
    prev = F.lag("month_close").over(Window.partitionBy("ticker").orderBy("month_start"))
    framed = months.select("*", prev.alias("prev_close"))
    return framed.select("ticker", "month_start", "month_close", "prev_close",
                         percent_change("month_close", "prev_close").alias("return_pct"))


def annual_returns(fact: DataFrame) -> DataFrame:
    """Year-end close against the previous year that has bars."""
    years = fact.groupBy("ticker", F.year("price_date").alias("year")).agg(
        F.max_by("close_price", "price_date").alias("year_close"), F.count(F.lit(1)).alias("bars"))
    prev = F.lag("year_close").over(Window.partitionBy("ticker").orderBy("year"))
    framed = years.select("*", prev.alias("prev_close"))
    return framed.select("ticker", F.col("year").cast("int"), "year_close", "prev_close",
                         percent_change("year_close", "prev_close").alias("return_pct"), "bars")


def daily_market_breadth(fact: DataFrame) -> DataFrame:
    """Advancers, decliners and unchanged stocks per date, index tickers left out."""
    r = F.col("daily_return_pct")
    out = fact.where(~is_index()).groupBy("price_date").agg(
        F.count(F.lit(1)).alias("tickers"), F.count_if(r > 0).alias("advancers"),
        F.count_if(r < 0).alias("decliners"), F.count_if(r == 0).alias("unchanged"),
        F.count_if(r.isNull()).alias("no_return"))
    return out.withColumn("advance_decline", F.col("advancers") - F.col("decliners"))


def sectors(reference: DataFrame) -> DataFrame:
    """Exact ticker to sector with surrounding white space removed."""
    return reference.select("ticker", strip_space("sector").alias("sector"))


def with_sector(df: DataFrame, reference: DataFrame) -> DataFrame:
    return df.join(sectors(reference), "ticker", "left")


def sector_daily_returns(fact: DataFrame, reference: DataFrame) -> DataFrame:
    """Mean daily return per sector and date; tickers without a sector form one group."""
    per_ticker = fact.select("ticker", "price_date", "daily_return_pct")
    r = F.col("daily_return_pct")
    return with_sector(per_ticker, reference).groupBy("sector", "price_date").agg(
        F.count(F.lit(1)).alias("members"), F.count(r).alias("with_return"),
        F.avg(_d(r)).alias("mean_return_pct"))


def sector_summary(fact: DataFrame, reference: DataFrame) -> DataFrame:
    """Tickers, bars, span and mean returns of each sector, pre-aggregated per ticker."""
    r = F.col("daily_return_pct")
    per_ticker = fact.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_bars"), F.min("price_date").alias("_first"),
        F.max("price_date").alias("_last"), F.sum(_d(r)).alias("_sum_r"), F.count(r).alias("_n_r"),
        F.max_by("cumulative_return_pct", "price_date").alias("_total"))
    return with_sector(per_ticker, reference).groupBy("sector").agg(
        F.count(F.lit(1)).alias("tickers"), F.sum("_bars").alias("bars"),
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"),
        F.try_divide(F.sum("_sum_r"), F.sum("_n_r")).alias("mean_daily_return_pct"),
        F.avg(_d("_total")).alias("mean_total_return_pct"))


def top_movers(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` biggest gainers and losers per date; a top-k per date by design."""
    rows = fact.where(F.col("daily_return_pct").isNotNull() & ~is_index()).select(
        "price_date", "ticker", "daily_return_pct")
    r = F.col("daily_return_pct")
    up = Window.partitionBy("price_date").orderBy(r.desc(), F.col("ticker").asc())
    down = Window.partitionBy("price_date").orderBy(r.asc(), F.col("ticker").asc())
    gainers = rows.select("*", F.row_number().over(up).alias("rank")).where(F.col("rank") <= n)
    losers = rows.select("*", F.row_number().over(down).alias("rank")).where(F.col("rank") <= n)
    pick = ["price_date", "side", F.col("rank").cast("int").alias("rank"), "ticker", "daily_return_pct"]
    return (gainers.withColumn("side", F.lit("gainer")).select(*pick)
            .unionByName(losers.withColumn("side", F.lit("loser")).select(*pick)))


def sector_rotation(monthly: DataFrame, reference: DataFrame) -> DataFrame:
    """Sectors ranked each month by the mean monthly return of their tickers."""
    rows = with_sector(monthly, reference).where(F.col("sector").isNotNull() & F.col("return_pct").isNotNull())
    per = rows.groupBy("month_start", "sector").agg(
        F.count(F.lit(1)).alias("tickers"), F.avg(_d("return_pct")).alias("mean_return_pct"))
    w = Window.partitionBy("month_start").orderBy(F.col("mean_return_pct").desc(), F.col("sector").asc())
    return per.select("*", F.row_number().over(w).cast("int").alias("rank"))


def equal_weight_index(fact: DataFrame, base: float = 100.0) -> DataFrame:
    """Index level compounding the mean daily return of all stocks.

    The per-date table has one row per date, bounded by the calendar, so the
    running product runs in one ordered window over it.
    """
    r = F.col("daily_return_pct")
    daily = fact.where(~is_index()).groupBy("price_date").agg(
        F.count(r).alias("with_return"), F.avg(_d(r)).alias("mean_return_pct"))
    growth = F.coalesce(1 + F.col("mean_return_pct") / 100, F.lit(1.0))
    upto = Window.orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("price_date", "with_return", "mean_return_pct",
                        (F.lit(base) * F.product(growth).over(upto)).alias("index_level"))


def return_category_counts(fact: DataFrame) -> DataFrame:
    cat = F.col("daily_return_category")
    return fact.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        *[F.count_if(cat == name).alias(name) for name in ["strong_up", "up", "flat", "down", "strong_down"]],
        F.count_if(F.col("daily_return_pct").isNull()).alias("no_return"))


def risk_return_summary(fact: DataFrame, min_obs: int = 20, periods: int = 252) -> DataFrame:
    """Annualised mean return, volatility and their ratio per ticker."""
    r = _d("daily_return_pct")
    stats = fact.groupBy("ticker").agg(F.count(r).alias("observations"), F.avg(r).alias("mean_daily_pct"),
                                        F.stddev_samp(r).alias("volatility_daily_pct"))
    ann_r = F.col("mean_daily_pct") * periods
    ann_v = F.col("volatility_daily_pct") * float(periods) ** 0.5
    return stats.where(F.col("observations") >= min_obs).select(
        "ticker", "observations", "mean_daily_pct", "volatility_daily_pct",
        ann_r.alias("annual_return_pct"), ann_v.alias("annual_volatility_pct"),
        F.when(ann_v != 0, ann_r / ann_v).alias("return_to_risk"))


def drawdown_series(fact: DataFrame) -> DataFrame:
    """Running peak close and the percentage fall below it."""
    upto = Window.partitionBy("ticker").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    peaked = fact.select("ticker", "price_date", "close_price", F.max("close_price").over(upto).alias("running_peak"))
    p = F.col("running_peak")
    dd = F.when(p != 0, _d(F.try_divide((p - F.col("close_price")) * 100, p)))
    return peaked.select("*", dd.alias("drawdown_pct"))


def max_drawdown(fact: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall per ticker with the dates of that peak and trough."""
    w = Window.partitionBy("ticker")
    upto = w.orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    c = F.col("close_price")
    peaked = fact.select("ticker", "price_date", c, F.max(c).over(upto).alias("_peak"))
    p = F.col("_peak")
    dd = F.when(p != 0, F.try_divide((p - c) * 100, p))
    step1 = peaked.select("*", dd.alias("_dd"))
    step2 = step1.select("*", F.max("_dd").over(w).alias("_max"))
    trough = F.min(F.when(F.col("_dd") == F.col("_max"), F.col("price_date"))).over(w)
    step3 = step2.select("*", trough.alias("_trough"))
    trough_peak = F.max(F.when(F.col("price_date") == F.col("_trough"), F.col("_peak"))).over(w)
    step4 = step3.select("*", trough_peak.alias("_tpeak"))
    per = step4.groupBy("ticker").agg(
        F.first("_max").alias("_max"), F.first("_trough").alias("_trough"),
        F.min(F.when((F.col("close_price") == F.col("_tpeak")) & (F.col("price_date") <= F.col("_trough")),
                     F.col("price_date"))).alias("_peak_date"))
    flat = F.col("_max") == 0
    return per.select("ticker", _d("_max").alias("max_drawdown_pct"),
                      F.when(~flat, F.col("_peak_date")).alias("peak_date"),
                      F.when(~flat, F.col("_trough")).alias("trough_date"))


def value_at_risk(fact: DataFrame, level: float = 0.95, min_obs: int = 20) -> DataFrame:
    """Historical one-day value at risk and expected shortfall from sorted returns."""
    r = F.col("daily_return_pct")
    rows = fact.where(r.isNotNull()).select("ticker", r)
    ranked = rows.select("*", F.row_number().over(Window.partitionBy("ticker").orderBy(r)).alias("_i"),
                         F.count(F.lit(1)).over(Window.partitionBy("ticker")).alias("_n"))
    tail_pct = round((1 - level) * 100)
    k = F.floor((F.col("_n") * tail_pct + 99) / 100)
    tail = ranked.where((F.col("_n") >= min_obs) & (F.col("_i") <= k))
    return tail.groupBy("ticker").agg(
        F.first("_n").cast("long").alias("observations"),
        (-F.max(r)).alias("var_95_pct"),
        (-F.avg(_d(r))).alias("expected_shortfall_pct"))


def approx_return_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate return percentiles per ticker; each estimate is one of the ticker's values."""
    fractions = [0.01, 0.05, 0.50, 0.95, 0.99]
    r = F.col("daily_return_pct")
    q = fact.where(r.isNotNull()).groupBy("ticker").agg(
        F.count(r).alias("observations"), F.percentile_approx(r, fractions, accuracy).alias("_q"))
    names = ["p01", "p05", "p50", "p95", "p99"]
    return q.select("ticker", "observations", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def benchmark_ticker(fact: DataFrame) -> Column:
    """The index ticker with the most rows (smallest symbol on ties), as a scalar subquery."""
    counts = fact.where(is_index()).groupBy("ticker").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("ticker").asc()).limit(1).select("ticker").scalar()


def _benchmark_rows(fact: DataFrame, cols: list[str]) -> DataFrame:
    """The benchmark's rows keyed by date: one per date, bounded by the calendar."""
    bench = fact.where(F.col("ticker") == benchmark_ticker(fact))
    return F.broadcast(bench.select("price_date", *[F.col(c).alias(f"bench_{c}") for c in cols]))


def others(fact: DataFrame) -> DataFrame:
    """Rows of every ticker but the benchmark; all tickers where there is no index."""
    return fact.where(F.col("ticker").isNotNull() & ~F.col("ticker").eqNullSafe(benchmark_ticker(fact)))


def _correlation(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    """Pearson correlation, NULL where a series is constant. Spark's ``corr`` divides by zero there."""
    return F.when((variance_a > 0) & (variance_b > 0), covariance / F.sqrt(variance_a * variance_b))


def beta_to_benchmark(fact: DataFrame, min_days: int = 60) -> DataFrame:
    """Beta and correlation of daily returns against the benchmark on common dates."""
    bench = _benchmark_rows(fact, ["daily_return_pct"])
    rows = others(fact).select("ticker", "price_date", "daily_return_pct").join(bench, "price_date")
    rows = rows.where(F.col("daily_return_pct").isNotNull() & F.col("bench_daily_return_pct").isNotNull())
    r, b = _d("daily_return_pct"), _d("bench_daily_return_pct")
    stats = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("common_days"), F.covar_pop(r, b).alias("_cov"),
        F.var_pop(b).alias("_vb"), F.var_pop(r).alias("_vr"))
    return stats.where(F.col("common_days") >= min_days).select(
        "ticker", "common_days",
        F.when(F.col("_vb") > 0, F.col("_cov") / F.col("_vb")).alias("beta"),
        _correlation(F.col("_cov"), F.col("_vr"), F.col("_vb")).alias("correlation"))


def relative_strength(fact: DataFrame) -> DataFrame:
    """Cumulative return minus the benchmark's on the same date."""
    bench = _benchmark_rows(fact, ["cumulative_return_pct"])
    rows = others(fact).select("ticker", "price_date", "cumulative_return_pct").join(bench, "price_date", "left")
    return rows.select("ticker", "price_date", "cumulative_return_pct",
                       F.col("bench_cumulative_return_pct").alias("bench_cumulative_pct"),
                       (F.col("cumulative_return_pct") - F.col("bench_cumulative_return_pct"))
                       .cast(PRICE).alias("relative_pct"))


def rolling_benchmark_correlation(fact: DataFrame, rows: int = 60, min_pairs: int = 20) -> DataFrame:
    """Trailing correlation of a ticker's daily returns with the benchmark's."""
    bench = _benchmark_rows(fact, ["daily_return_pct"])
    joined = others(fact).select("ticker", "price_date", "daily_return_pct").join(bench, "price_date", "left")
    both = F.col("daily_return_pct").isNotNull() & F.col("bench_daily_return_pct").isNotNull()
    r = F.when(both, _d("daily_return_pct"))
    b = F.when(both, _d("bench_daily_return_pct"))
    w = Window.partitionBy("ticker").orderBy("price_date").rowsBetween(-(rows - 1), 0)
    pairs = F.count_if(both).over(w)
    correlation = _correlation(F.covar_pop(r, b).over(w), F.var_pop(r).over(w), F.var_pop(b).over(w))
    return joined.select("ticker", "price_date", pairs.cast("int").alias("pairs"),
                         F.when(pairs >= min_pairs, correlation).alias("correlation"))


def rolling_benchmark_beta(fact: DataFrame, rows: int = 60, min_pairs: int = 20) -> DataFrame:
    """Trailing beta of a ticker's daily returns to the benchmark's, over its last ``rows`` bars.

    A pair is a bar of the window with a return on a date the benchmark also
    has one. beta = population covariance / population variance of the
    benchmark over the pairs; NULL below ``min_pairs`` pairs or when the
    benchmark is constant there.
    """
    bench = _benchmark_rows(fact, ["daily_return_pct"])
    joined = others(fact).select("ticker", "price_date", "daily_return_pct").join(bench, "price_date", "left")
    both = F.col("daily_return_pct").isNotNull() & F.col("bench_daily_return_pct").isNotNull()
    r = F.when(both, _d("daily_return_pct"))
    b = F.when(both, _d("bench_daily_return_pct"))
    w = Window.partitionBy("ticker").orderBy("price_date").rowsBetween(-(rows - 1), 0)
    pairs = F.count_if(both).over(w)
    var_b = F.var_pop(b).over(w)
    ok = (pairs >= min_pairs) & (var_b > 0)
    return joined.select("ticker", "price_date", pairs.cast("int").alias("pairs"),
                         F.when(ok, F.covar_pop(r, b).over(w) / var_b).alias("beta"))


def annual_excess_returns(annual: DataFrame, fact: DataFrame) -> DataFrame:
    """Calendar-year return minus the benchmark's return for the same year."""
    bench_name = benchmark_ticker(fact)
    bench = F.broadcast(annual.where(F.col("ticker") == bench_name)
                        .select("year", F.col("return_pct").alias("bench_return_pct")))
    rows = annual.where(F.col("ticker").isNotNull() & ~F.col("ticker").eqNullSafe(bench_name) & F.col("return_pct").isNotNull())
    joined = rows.select("ticker", "year", "return_pct").join(bench, "year", "left")
    excess = (F.col("return_pct") - F.col("bench_return_pct")).cast(PRICE)
    return joined.select("ticker", "year", "return_pct", "bench_return_pct", excess.alias("excess_pct"),
                         F.when(excess.isNotNull(), excess > 0).alias("beat_benchmark"))


# Reference SQL of the exact measures, each over a relation named current_fact.

DAILY_MARKET_BREADTH_SQL = """
SELECT price_date, count(*) AS tickers,
       count(*) FILTER (WHERE daily_return_pct > 0) AS advancers,
       count(*) FILTER (WHERE daily_return_pct < 0) AS decliners,
       count(*) FILTER (WHERE daily_return_pct = 0) AS unchanged,
       count(*) FILTER (WHERE daily_return_pct IS NULL) AS no_return,
       count(*) FILTER (WHERE daily_return_pct > 0) - count(*) FILTER (WHERE daily_return_pct < 0)
           AS advance_decline
FROM current_fact
WHERE NOT starts_with(ticker, '^')
GROUP BY price_date
"""

_RESAMPLED_SQL = """
SELECT ticker, {start} AS {label},
       arg_min_null(open_price, price_date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max_null(close_price, price_date) AS close_price,
       sum(volume) AS volume, count(*) AS bars
FROM current_fact
GROUP BY ALL
"""

WEEKLY_BARS_SQL = _RESAMPLED_SQL.format(start="CAST(date_trunc('week', price_date) AS DATE)", label="week_start")
MONTHLY_BARS_SQL = _RESAMPLED_SQL.format(start="CAST(date_trunc('month', price_date) AS DATE)", label="month_start")

MONTHLY_RETURNS_SQL = """
SELECT ticker, month_start, month_close, prev_close,
       CASE WHEN prev_close <> 0
            THEN CAST(round((month_close - prev_close) * 100 / CAST(prev_close AS DECIMAL(38, 20)), 2)
                      AS DECIMAL(18, 2)) END AS return_pct
FROM (
    SELECT *, lag(month_close) OVER (PARTITION BY ticker ORDER BY month_start) AS prev_close
    FROM (SELECT ticker, CAST(date_trunc('month', price_date) AS DATE) AS month_start,
                 arg_max(close_price, price_date) AS month_close
          FROM current_fact GROUP BY ALL) AS months
) AS framed
"""

ANNUAL_RETURNS_SQL = """
SELECT ticker, year, year_close, prev_close,
       CASE WHEN prev_close <> 0
            THEN CAST(round((year_close - prev_close) * 100 / CAST(prev_close AS DECIMAL(38, 20)), 2)
                      AS DECIMAL(18, 2)) END AS return_pct,
       bars
FROM (
    SELECT *, lag(year_close) OVER (PARTITION BY ticker ORDER BY year) AS prev_close
    FROM (SELECT ticker, CAST(year(price_date) AS INTEGER) AS year,
                 arg_max(close_price, price_date) AS year_close, count(*) AS bars
          FROM current_fact GROUP BY ALL) AS years
) AS framed
"""

TOP_MOVERS_BY_DATE_SQL = """
SELECT price_date, side, CAST(rank AS INTEGER) AS rank, ticker, daily_return_pct
FROM (
    SELECT price_date, 'gainer' AS side, ticker, daily_return_pct,
           row_number() OVER (PARTITION BY price_date ORDER BY daily_return_pct DESC, ticker) AS rank
    FROM current_fact WHERE daily_return_pct IS NOT NULL AND NOT starts_with(ticker, '^')
    UNION ALL
    SELECT price_date, 'loser' AS side, ticker, daily_return_pct,
           row_number() OVER (PARTITION BY price_date ORDER BY daily_return_pct ASC, ticker) AS rank
    FROM current_fact WHERE daily_return_pct IS NOT NULL AND NOT starts_with(ticker, '^')
) AS ranked
WHERE rank <= 5
"""

RETURN_CATEGORY_COUNTS_SQL = """
SELECT ticker, count(*) AS bars,
       count(*) FILTER (WHERE daily_return_category = 'strong_up') AS strong_up,
       count(*) FILTER (WHERE daily_return_category = 'up') AS up,
       count(*) FILTER (WHERE daily_return_category = 'flat') AS flat,
       count(*) FILTER (WHERE daily_return_category = 'down') AS down,
       count(*) FILTER (WHERE daily_return_category = 'strong_down') AS strong_down,
       count(*) FILTER (WHERE daily_return_pct IS NULL) AS no_return
FROM current_fact
GROUP BY ticker
"""

DRAWDOWN_SERIES_SQL = """
SELECT ticker, price_date, close_price, running_peak,
       CASE WHEN running_peak <> 0
            THEN CAST((running_peak - close_price) * 100 AS DOUBLE) / CAST(running_peak AS DOUBLE) END
           AS drawdown_pct
FROM (SELECT ticker, price_date, close_price,
             max(close_price) OVER (PARTITION BY ticker ORDER BY price_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak
      FROM current_fact) AS peaked
"""

MAX_DRAWDOWN_SQL = """
WITH peaked AS (
    SELECT ticker, price_date, close_price,
           max(close_price) OVER (PARTITION BY ticker ORDER BY price_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM current_fact
),
drawn AS (
    SELECT *, (peak - close_price) * 100 / CAST(peak AS DECIMAL(38, 20)) AS dd
    FROM peaked WHERE peak <> 0
),
worst AS (
    SELECT ticker, max(dd) AS max_dd FROM drawn GROUP BY ticker
),
trough AS (
    SELECT d.ticker, min(d.price_date) AS trough_date
    FROM drawn AS d JOIN worst AS w ON d.ticker = w.ticker AND d.dd = w.max_dd
    GROUP BY d.ticker
),
trough_peak AS (
    SELECT t.ticker, t.trough_date, d.peak
    FROM trough AS t JOIN drawn AS d ON d.ticker = t.ticker AND d.price_date = t.trough_date
),
peak_day AS (
    SELECT p.ticker, min(f.price_date) AS peak_date
    FROM trough_peak AS p JOIN current_fact AS f
      ON f.ticker = p.ticker AND f.price_date <= p.trough_date AND f.close_price = p.peak
    GROUP BY p.ticker
)
SELECT t.ticker, CAST(w.max_dd AS DOUBLE) AS max_drawdown_pct,
       CASE WHEN w.max_dd <> 0 THEN k.peak_date END AS peak_date,
       CASE WHEN w.max_dd <> 0 THEN tr.trough_date END AS trough_date
FROM (SELECT DISTINCT ticker FROM current_fact) AS t
LEFT JOIN worst AS w ON w.ticker = t.ticker
LEFT JOIN trough AS tr ON tr.ticker = t.ticker
LEFT JOIN peak_day AS k ON k.ticker = t.ticker
"""

VALUE_AT_RISK_95_SQL = """
SELECT ticker, any_value(n) AS observations,
       -max(daily_return_pct) AS var_95_pct,
       -avg(CAST(daily_return_pct AS DOUBLE)) AS expected_shortfall_pct
FROM (
    SELECT ticker, daily_return_pct,
           row_number() OVER (PARTITION BY ticker ORDER BY daily_return_pct) AS i,
           count(*) OVER (PARTITION BY ticker) AS n
    FROM current_fact WHERE daily_return_pct IS NOT NULL
) AS ranked
WHERE n >= 20 AND i <= ceil(n * 5 / 100.0)
GROUP BY ticker
"""

_SECTORS_SQL = "SELECT ticker, regexp_replace(sector, '^\\s+|\\s+$', '', 'g') AS sector FROM ticker_reference"

SECTOR_DAILY_RETURNS_SQL = f"""
SELECT s.sector, f.price_date, count(*) AS members, count(f.daily_return_pct) AS with_return,
       avg(CAST(f.daily_return_pct AS DOUBLE)) AS mean_return_pct
FROM current_fact f LEFT JOIN ({_SECTORS_SQL}) AS s ON f.ticker = s.ticker
GROUP BY s.sector, f.price_date
"""

SECTOR_SUMMARY_SQL = f"""
WITH rows_ AS (SELECT f.*, s.sector FROM current_fact f LEFT JOIN ({_SECTORS_SQL}) AS s ON f.ticker = s.ticker),
per_sector AS (SELECT sector, count(DISTINCT ticker) AS tickers, count(*) AS bars,
                      min(price_date) AS first_date, max(price_date) AS last_date,
                      avg(CAST(daily_return_pct AS DOUBLE)) AS mean_daily_return_pct
               FROM rows_ GROUP BY sector),
latest AS (SELECT sector, ticker, arg_max_null(cumulative_return_pct, price_date) AS total
           FROM rows_ GROUP BY sector, ticker),
totals AS (SELECT sector, avg(CAST(total AS DOUBLE)) AS mean_total_return_pct FROM latest GROUP BY sector)
SELECT p.*, t.mean_total_return_pct
FROM per_sector p JOIN totals t ON p.sector IS NOT DISTINCT FROM t.sector
"""

EQUAL_WEIGHT_INDEX_SQL = """
SELECT price_date, with_return, mean_return_pct,
       100 * product(coalesce(1 + mean_return_pct / 100, 1.0))
             OVER (ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_level
FROM (SELECT price_date, count(daily_return_pct) AS with_return,
             avg(CAST(daily_return_pct AS DOUBLE)) AS mean_return_pct
      FROM current_fact WHERE NOT starts_with(ticker, '^') GROUP BY price_date) AS daily
"""

RISK_RETURN_SUMMARY_SQL = """
SELECT ticker, observations, mean_daily_pct, volatility_daily_pct,
       252 * mean_daily_pct AS annual_return_pct, sqrt(252) * volatility_daily_pct AS annual_volatility_pct,
       CASE WHEN volatility_daily_pct <> 0
            THEN 252 * mean_daily_pct / (sqrt(252) * volatility_daily_pct) END AS return_to_risk
FROM (SELECT ticker, count(*) AS observations, avg(r) AS mean_daily_pct, stddev_samp(r) AS volatility_daily_pct
      FROM (SELECT ticker, CAST(daily_return_pct AS DOUBLE) AS r FROM current_fact
            WHERE daily_return_pct IS NOT NULL) AS returns_
      GROUP BY ticker) AS stats
WHERE observations >= 20
"""

# The benchmark: the index ticker with the most current rows, smallest symbol on ties.
_BENCHMARK_SQL = """
SELECT ticker FROM current_fact WHERE starts_with(ticker, '^')
GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1
"""

BETA_TO_BENCHMARK_SQL = f"""
WITH bench AS (SELECT price_date, CAST(daily_return_pct AS DOUBLE) AS b FROM current_fact
               WHERE ticker = ({_BENCHMARK_SQL}) AND daily_return_pct IS NOT NULL),
pairs AS (SELECT f.ticker, CAST(f.daily_return_pct AS DOUBLE) AS r, bench.b
          FROM current_fact f JOIN bench ON f.price_date = bench.price_date
          WHERE f.ticker <> ({_BENCHMARK_SQL}) AND f.daily_return_pct IS NOT NULL)
SELECT ticker, count(*) AS common_days,
       CASE WHEN var_pop(b) > 0 THEN covar_pop(r, b) / var_pop(b) END AS beta,
       CASE WHEN var_pop(b) > 0 AND var_pop(r) > 0 THEN corr(r, b) END AS correlation
FROM pairs GROUP BY ticker HAVING count(*) >= 60
"""

RELATIVE_STRENGTH_VS_BENCHMARK_SQL = f"""
WITH bench AS (SELECT price_date, cumulative_return_pct AS bench_cumulative_pct FROM current_fact
               WHERE ticker = ({_BENCHMARK_SQL}))
SELECT f.ticker, f.price_date, f.cumulative_return_pct, bench.bench_cumulative_pct,
       f.cumulative_return_pct - bench.bench_cumulative_pct AS relative_pct
FROM current_fact f LEFT JOIN bench ON f.price_date = bench.price_date
WHERE f.ticker <> ({_BENCHMARK_SQL})
"""

ROLLING_BENCHMARK_CORRELATION_60_SQL = f"""
WITH bench AS (SELECT price_date, daily_return_pct AS b FROM current_fact WHERE ticker = ({_BENCHMARK_SQL})),
joined AS (SELECT f.ticker, f.price_date,
                  CASE WHEN f.daily_return_pct IS NOT NULL AND bench.b IS NOT NULL
                       THEN CAST(f.daily_return_pct AS DOUBLE) END AS r,
                  CASE WHEN f.daily_return_pct IS NOT NULL AND bench.b IS NOT NULL
                       THEN CAST(bench.b AS DOUBLE) END AS b
           FROM current_fact f LEFT JOIN bench ON f.price_date = bench.price_date
           WHERE f.ticker <> ({_BENCHMARK_SQL})),
framed AS (SELECT ticker, price_date, CAST(count(r) OVER w AS INTEGER) AS pairs,
                  var_pop(r) OVER w AS vr, var_pop(b) OVER w AS vb, corr(r, b) OVER w AS c
           FROM joined
           WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))
SELECT ticker, price_date, pairs, CASE WHEN pairs >= 20 AND vr > 0 AND vb > 0 THEN c END AS correlation
FROM framed
"""

ANNUAL_EXCESS_RETURNS_SQL = f"""
WITH annual AS ({ANNUAL_RETURNS_SQL}),
bench AS (SELECT year, return_pct AS bench_return_pct FROM annual WHERE ticker = ({_BENCHMARK_SQL}))
SELECT a.ticker, a.year, a.return_pct, bench.bench_return_pct,
       a.return_pct - bench.bench_return_pct AS excess_pct,
       a.return_pct - bench.bench_return_pct > 0 AS beat_benchmark
FROM annual a LEFT JOIN bench ON a.year = bench.year
WHERE a.ticker <> ({_BENCHMARK_SQL}) AND a.return_pct IS NOT NULL
"""

SECTOR_ROTATION_MONTHLY_SQL = f"""
WITH monthly AS ({MONTHLY_RETURNS_SQL}),
per AS (SELECT m.month_start, s.sector, count(*) AS tickers, avg(CAST(m.return_pct AS DOUBLE)) AS mean_return_pct
        FROM monthly m JOIN ({_SECTORS_SQL}) AS s ON m.ticker = s.ticker
        WHERE s.sector IS NOT NULL AND m.return_pct IS NOT NULL
        GROUP BY m.month_start, s.sector)
SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY mean_return_pct DESC, sector) AS INTEGER)
           AS rank
FROM per
"""

ROLLING_BETA_60_SQL = f"""
WITH bench AS (SELECT price_date, daily_return_pct AS b FROM current_fact WHERE ticker = ({_BENCHMARK_SQL})),
joined AS (SELECT f.ticker, f.price_date,
                  CASE WHEN f.daily_return_pct IS NOT NULL AND bench.b IS NOT NULL
                       THEN CAST(f.daily_return_pct AS DOUBLE) END AS r,
                  CASE WHEN f.daily_return_pct IS NOT NULL AND bench.b IS NOT NULL
                       THEN CAST(bench.b AS DOUBLE) END AS b
           FROM current_fact f LEFT JOIN bench ON f.price_date = bench.price_date
           WHERE f.ticker <> ({_BENCHMARK_SQL})),
framed AS (SELECT ticker, price_date, CAST(count(r) OVER w AS INTEGER) AS pairs,
                  var_pop(b) OVER w AS vb, covar_pop(r, b) OVER w AS cv
           FROM joined
           WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))
SELECT ticker, price_date, pairs, CASE WHEN pairs >= 20 AND vb > 0 THEN cv / vb END AS beta
FROM framed
"""
