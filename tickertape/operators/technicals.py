"""Technical indicators over current bars.

Input is the current fact: one valid bar per ticker and date. A ticker's series
therefore holds at most one row per calendar day, a bound that does not grow
with deliveries or tickers, so each indicator is a plain window partitioned by
ticker and ordered by date. Recursive averages (EMA, Wilder's RSI) cannot be
written as frames; they run per ticker in ``applyInPandas`` over the same
bounded groups, vectorised with pandas.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.functions.numeric import PRICE

# The per-ticker pandas functions travel with each task, so Python workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def by_ticker() -> Window:
    """The order in which the current fact's own metrics run, so that its rows are not sorted again."""
    return Window.partitionBy("ticker").orderBy(F.col("price_date").asc_nulls_last())


def trailing(rows: int, end: int = 0) -> Window:
    """This row and up to ``rows - 1`` earlier ones (or ending ``end`` rows back)."""
    return by_ticker().rowsBetween(-(rows - 1) + end, end)


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def rolling_volatility(fact: DataFrame, rows: int = 30) -> DataFrame:
    """Sample standard deviation of the daily returns of the last ``rows`` bars."""
    w = trailing(rows)
    r = _d("daily_return_pct")
    used = F.count(r).over(w)
    return fact.select("ticker", "price_date", used.cast("int").alias("values_used"),
                       F.when(used >= 2, F.stddev_samp(r).over(w)).alias(f"volatility_{rows}"))


def bollinger_bands(fact: DataFrame, rows: int = 20, width: float = 2.0) -> DataFrame:
    """Mean close plus and minus ``width`` population standard deviations, and %B."""
    w = trailing(rows)
    close = F.col("close_price")
    banded = fact.select(
        "ticker", "price_date", close,
        F.count(F.lit(1)).over(w).cast("int").alias("window_rows"),
        F.avg(_d(close)).over(w).alias("middle"),
        F.stddev_pop(_d(close)).over(w).alias("_sd"))
    upper = F.col("middle") + width * F.col("_sd")
    lower = F.col("middle") - width * F.col("_sd")
    b = banded.select("*", upper.alias("upper"), lower.alias("lower"))
    pct = F.when(F.col("upper") != F.col("lower"),
                 (_d(close) - F.col("lower")) / (F.col("upper") - F.col("lower")))
    return b.select("ticker", "price_date", "window_rows", "middle", "upper", "lower", pct.alias("percent_b"))


def average_true_range(fact: DataFrame, rows: int = 14) -> DataFrame:
    """True range (with overnight gaps) and its trailing mean."""
    h, l = F.col("high_price"), F.col("low_price")
    prev = F.lag("close_price").over(by_ticker())
    tr = F.when(h.isNotNull() & l.isNotNull(), F.greatest(h - l, F.abs(h - prev), F.abs(l - prev)))
    ranged = fact.select("ticker", "price_date", tr.cast(PRICE).alias("true_range"))
    return ranged.select("*", F.avg(_d("true_range")).over(trailing(rows)).alias(f"atr_{rows}"))


def fifty_two_week_range(fact: DataFrame, rows: int = 252) -> DataFrame:
    """Trailing high and low over ``rows`` bars, with new-high and new-low flags.

    A ticker's bars are cut into blocks of ``rows - 1``. The bars before a bar that count are the end
    of one block and the start of the next, so their extremes follow from running ones, and a bar
    costs the same however long the range is.
    """
    h, l, before = F.col("high_price"), F.col("low_price"), rows - 1
    block = Window.partitionBy("ticker", "_block")
    upto = block.orderBy(F.col("price_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    onward = block.orderBy(F.col("price_date").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    bars = fact.select("ticker", "price_date", h, l, F.floor((F.row_number().over(by_ticker()) - 1) / before).alias("_block"))
    bars = bars.select("*", F.max(h).over(onward).alias("_h_on"), F.min(l).over(onward).alias("_l_on"))
    bars = bars.select("*", F.max(h).over(upto).alias("_h_to"), F.min(l).over(upto).alias("_l_to"))
    back = lambda c, n: F.lag(c, n).over(by_ticker())
    bars = bars.select("ticker", "price_date", h, l, F.greatest(back("_h_on", before), back("_h_to", 1)).alias("_prior_h"),
                       F.least(back("_l_on", before), back("_l_to", 1)).alias("_prior_l"))
    prior_h, prior_l = F.col("_prior_h"), F.col("_prior_l")
    return bars.select(
        "ticker", "price_date", F.greatest(prior_h, h).alias(f"high_{rows}"), F.least(prior_l, l).alias(f"low_{rows}"),
        (h.isNotNull() & (prior_h.isNull() | (h > prior_h))).alias("new_high"),
        (l.isNotNull() & (prior_l.isNull() | (l < prior_l))).alias("new_low"))


def volume_spikes(fact: DataFrame, rows: int = 30, factor: int = 3, min_prior: int = 10) -> DataFrame:
    """Bars with volume at least ``factor`` times the mean of the preceding ``rows`` bars."""
    before = trailing(rows, -1)
    prior = fact.select("ticker", "price_date", "volume",
                        F.count(F.lit(1)).over(before).alias("_n"), F.sum("volume").over(before).alias("_s"))
    spikes = prior.where((F.col("_n") >= min_prior) & (F.col("volume") * F.col("_n") >= factor * F.col("_s")))
    avg = F.col("_s") / F.col("_n")
    return spikes.select("ticker", "price_date", "volume", avg.alias("prior_avg_volume"),
                         (F.col("volume") / avg).alias("ratio"))


def opening_gaps(fact: DataFrame, percent: int = 5) -> DataFrame:
    """Bars opening at least ``percent`` % away from the previous close."""
    framed = fact.select("ticker", "price_date", "open_price",
                         F.lag("close_price").over(by_ticker()).alias("prev_close"))
    o, p = F.col("open_price"), F.col("prev_close")
    gaps = framed.where(p.isNotNull() & o.isNotNull() & (p != 0)
                        & (F.abs(o - p) * 100 >= percent * F.abs(p)))
    return gaps.select("ticker", "price_date", "prev_close", "open_price",
                       _d(F.try_divide((o - p) * 100, p)).alias("gap_pct"))


def volume_weighted_price(fact: DataFrame, rows: int = 20) -> DataFrame:
    """Trailing volume-weighted mean of the typical price (high + low + close) / 3."""
    w = trailing(rows)
    h, l, c, v = (F.col(x) for x in ("high_price", "low_price", "close_price", "volume"))
    has = h.isNotNull() & l.isNotNull()
    weighted = F.sum(F.when(has, (h + l + c) * v)).over(w)
    volume = F.sum(F.when(has, v)).over(w)
    used = F.count_if(has).over(w)
    vwap = F.when(used > 0, _d(weighted) / (_d(volume) * 3))
    return fact.select("ticker", "price_date", used.cast("int").alias("rows_used"), vwap.alias(f"vwap_{rows}"))


def moving_average_crossovers(fact: DataFrame) -> DataFrame:
    """Bars where the 7-bar mean crosses the 30-bar mean, skipping bars where they are equal."""
    s = F.signum(F.col("ma_7") - F.col("ma_30")).cast("int")
    signed = fact.select("ticker", "price_date", "ma_7", "ma_30", s.alias("_s"))
    earlier = by_ticker().rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(F.col("_s") != 0, F.col("_s")), ignorenulls=True).over(earlier)
    marked = signed.select("*", prev.alias("_prev"))
    cross = marked.where((F.col("_s") != 0) & (F.col("_prev") == -F.col("_s")))
    direction = F.when(F.col("_s") > 0, F.lit("golden")).otherwise(F.lit("death"))
    return cross.select("ticker", "price_date", direction.alias("direction"), "ma_7", "ma_30")


def momentum_streaks(fact: DataFrame) -> DataFrame:
    """Maximal runs of consecutive bars with the same momentum signal."""
    sig = F.col("momentum_signal")
    starts = F.when(F.lag(sig).over(by_ticker()).eqNullSafe(sig), 0).otherwise(1)
    flagged = fact.select("ticker", "price_date", sig, starts.alias("_start"))
    run = F.sum("_start").over(by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = flagged.select("*", run.alias("_run"))
    # A run has one signal. As a key it needs no sort, which picking a text from each group does.
    return (runs.groupBy("ticker", "_run", "momentum_signal")
            .agg(F.min("price_date").alias("start_date"), F.max("price_date").alias("end_date"), F.count(F.lit(1)).alias("bars"))
            .select("ticker", "start_date", "end_date", "momentum_signal", "bars"))


def fill_missing_sessions(fact: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every session of each ticker's span, carrying the last close over sessions without a bar.

    ``sessions`` holds session_date, one row per session (bounded by the calendar).
    """
    spans = fact.groupBy("ticker").agg(F.min("price_date").alias("_a"), F.max("price_date").alias("_b"))
    days = spans.select("ticker", F.explode(F.sequence("_a", "_b")).alias("day"))
    wanted = days.join(F.broadcast(sessions), F.col("day") == F.col("session_date")).select("ticker", "day")
    bars = fact.select("ticker", F.col("price_date").alias("day"), "close_price")
    grid = (wanted.withColumn("_session", F.lit(True))
            .join(bars, ["ticker", "day"], "full"))
    w = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.select("ticker", "day", "_session", F.col("close_price").isNull().alias("is_filled"),
                         F.last("close_price", ignorenulls=True).over(w).alias("close_price"))
    return filled.where(F.col("_session")).select(
        "ticker", F.col("day").alias("session_date"), "close_price", "is_filled")


def _ema(x: np.ndarray, span: int) -> np.ndarray:
    alpha = 2.0 / (span + 1)
    out = np.empty(len(x))
    acc = np.nan
    for i, v in enumerate(x):
        acc = v if i == 0 else alpha * v + (1 - alpha) * acc
        out[i] = acc
    return out


EMA_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("price_date", T.DateType()),
    T.StructField("ema_12", T.DoubleType()), T.StructField("ema_26", T.DoubleType()),
    T.StructField("macd", T.DoubleType()), T.StructField("signal_9", T.DoubleType()),
    T.StructField("histogram", T.DoubleType()),
])


def _macd_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("price_date")
    x = pdf["close_price"].astype(float).to_numpy()
    e12, e26 = _ema(x, 12), _ema(x, 26)
    macd = e12 - e26
    sig = _ema(macd, 9)
    return pd.DataFrame({"ticker": pdf["ticker"].to_numpy(), "price_date": pdf["price_date"].to_numpy(),
                         "ema_12": e12, "ema_26": e26, "macd": macd, "signal_9": sig, "histogram": macd - sig})


def exponential_moving_averages(fact: DataFrame) -> DataFrame:
    """12- and 26-bar EMAs of the close, MACD, its 9-bar signal and the histogram."""
    rows = fact.select("ticker", "price_date", F.col("close_price").cast("double"))
    return rows.groupBy("ticker").applyInPandas(_macd_group, EMA_SCHEMA)


RSI_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("price_date", T.DateType()),
    T.StructField("avg_gain", T.DoubleType()), T.StructField("avg_loss", T.DoubleType()),
    T.StructField("rsi", T.DoubleType()),
])


def _wilder_rsi(pdf: pd.DataFrame, rows: int) -> pd.DataFrame:
    pdf = pdf.sort_values("price_date")
    x = pdf["close_price"].astype(float).to_numpy()
    n = len(x)
    gain, loss = np.full(n, np.nan), np.full(n, np.nan)
    if n > rows:
        change = np.diff(x)
        g, l = np.maximum(change, 0), np.maximum(-change, 0)
        ag, al = g[:rows].mean(), l[:rows].mean()
        gain[rows], loss[rows] = ag, al
        for i in range(rows + 1, n):
            ag = ((rows - 1) * ag + g[i - 1]) / rows
            al = ((rows - 1) * al + l[i - 1]) / rows
            gain[i], loss[i] = ag, al
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(loss > 0, 100 - 100 / (1 + gain / loss), np.where(gain > 0, 100.0, 50.0))
    rsi = np.where(np.isnan(gain), np.nan, rsi)
    out = pd.DataFrame({"ticker": pdf["ticker"].to_numpy(), "price_date": pdf["price_date"].to_numpy(),
                        "avg_gain": gain, "avg_loss": loss, "rsi": rsi})
    return out.astype({"avg_gain": "float64", "avg_loss": "float64", "rsi": "float64"})


def rsi(fact: DataFrame, rows: int = 14) -> DataFrame:
    """Relative strength index over ``rows`` bars with Wilder's recursive smoothing."""
    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        return _wilder_rsi(pdf, rows)
    closes = fact.select("ticker", "price_date", F.col("close_price").cast("double"))
    return closes.groupBy("ticker").applyInPandas(per_ticker, RSI_SCHEMA)


# Reference SQL of the indicators, each over a relation named current_fact.

ROLLING_VOLATILITY_30_SQL = """
SELECT ticker, price_date,
       CAST(count(daily_return_pct) OVER w AS INTEGER) AS values_used,
       CASE WHEN count(daily_return_pct) OVER w >= 2
            THEN stddev_samp(CAST(daily_return_pct AS DOUBLE)) OVER w END AS volatility_30
FROM current_fact
WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

BOLLINGER_BANDS_20_SQL = """
SELECT ticker, price_date, window_rows, middle, middle + 2 * sd AS upper, middle - 2 * sd AS lower,
       CASE WHEN middle + 2 * sd <> middle - 2 * sd
            THEN (c - (middle - 2 * sd)) / ((middle + 2 * sd) - (middle - 2 * sd)) END AS percent_b
FROM (
    SELECT ticker, price_date, CAST(close_price AS DOUBLE) AS c,
           CAST(count(*) OVER w AS INTEGER) AS window_rows,
           CAST(avg(close_price) OVER w AS DOUBLE) AS middle,
           stddev_pop(CAST(close_price AS DOUBLE)) OVER w AS sd
    FROM current_fact
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) AS banded
"""

AVERAGE_TRUE_RANGE_14_SQL = """
SELECT ticker, price_date, true_range,
       avg(CAST(true_range AS DOUBLE)) OVER (PARTITION BY ticker ORDER BY price_date
                                             ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr_14
FROM (
    SELECT ticker, price_date,
           CAST(CASE WHEN high_price IS NULL OR low_price IS NULL THEN NULL
                     ELSE greatest(high_price - low_price,
                                   coalesce(abs(high_price - prev_close), high_price - low_price),
                                   coalesce(abs(low_price - prev_close), high_price - low_price)) END
                AS DECIMAL(18, 2)) AS true_range
    FROM (SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY price_date) AS prev_close
          FROM current_fact) AS framed
) AS ranged
"""

FIFTY_TWO_WEEK_RANGE_SQL = """
SELECT ticker, price_date, high_252, low_252,
       coalesce(high_price IS NOT NULL AND (prior_high IS NULL OR high_price > prior_high), false) AS new_high,
       coalesce(low_price IS NOT NULL AND (prior_low IS NULL OR low_price < prior_low), false) AS new_low
FROM (
    SELECT ticker, price_date, high_price, low_price,
           max(high_price) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS high_252,
           min(low_price) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS low_252,
           max(high_price) OVER (w ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING) AS prior_high,
           min(low_price) OVER (w ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING) AS prior_low
    FROM current_fact
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
) AS framed
"""

VOLUME_SPIKES_SQL = """
SELECT ticker, price_date, volume, CAST(s AS DOUBLE) / n AS prior_avg_volume,
       volume / (CAST(s AS DOUBLE) / n) AS ratio
FROM (
    SELECT ticker, price_date, volume,
           count(*) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS n,
           sum(volume) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS s
    FROM current_fact
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date)
) AS prior
WHERE n >= 10 AND CAST(volume AS HUGEINT) * n >= 3 * CAST(s AS HUGEINT)
"""

OPENING_GAPS_SQL = """
SELECT ticker, price_date, prev_close, open_price,
       CAST((open_price - prev_close) * 100 AS DOUBLE) / CAST(prev_close AS DOUBLE) AS gap_pct
FROM (SELECT ticker, price_date, open_price,
             lag(close_price) OVER (PARTITION BY ticker ORDER BY price_date) AS prev_close
      FROM current_fact) AS framed
WHERE prev_close IS NOT NULL AND open_price IS NOT NULL AND prev_close <> 0
  AND abs(open_price - prev_close) * 100 >= 5 * abs(prev_close)
"""

VOLUME_WEIGHTED_PRICE_20_SQL = """
SELECT ticker, price_date, CAST(rows_used AS INTEGER) AS rows_used,
       CASE WHEN rows_used > 0 THEN CAST(weighted AS DOUBLE) / (3.0 * CAST(vol AS DOUBLE)) END AS vwap_20
FROM (
    SELECT ticker, price_date,
           count(CASE WHEN high_price IS NOT NULL AND low_price IS NOT NULL THEN 1 END) OVER w AS rows_used,
           sum(CASE WHEN high_price IS NOT NULL AND low_price IS NOT NULL
                    THEN (high_price + low_price + close_price) * volume END) OVER w AS weighted,
           sum(CASE WHEN high_price IS NOT NULL AND low_price IS NOT NULL THEN volume END) OVER w AS vol
    FROM current_fact
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) AS framed
"""

MOVING_AVERAGE_CROSSOVERS_SQL = """
SELECT ticker, price_date, CASE WHEN s > 0 THEN 'golden' ELSE 'death' END AS direction, ma_7, ma_30
FROM (
    SELECT *, lag(s) OVER (PARTITION BY ticker ORDER BY price_date) AS prev_s
    FROM (SELECT ticker, price_date, ma_7, ma_30, CAST(sign(ma_7 - ma_30) AS INTEGER) AS s
          FROM current_fact) AS signed
    WHERE s <> 0
) AS nonzero
WHERE prev_s = -s
"""

MOMENTUM_STREAKS_SQL = """
SELECT ticker, min(price_date) AS start_date, max(price_date) AS end_date,
       any_value(momentum_signal) AS momentum_signal, count(*) AS bars
FROM (
    SELECT *, sum(starts) OVER (PARTITION BY ticker ORDER BY price_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM (SELECT ticker, price_date, momentum_signal,
                 CASE WHEN lag(momentum_signal) OVER (PARTITION BY ticker ORDER BY price_date)
                           IS NOT DISTINCT FROM momentum_signal THEN 0 ELSE 1 END AS starts
          FROM current_fact) AS flagged
) AS runs
GROUP BY ticker, run
"""

FILL_MISSING_SESSIONS_SQL = """
SELECT s.ticker, s.session_date,
       (SELECT f.close_price FROM current_fact AS f
        WHERE f.ticker = s.ticker AND f.price_date <= s.session_date
        ORDER BY f.price_date DESC LIMIT 1) AS close_price,
       NOT EXISTS (SELECT 1 FROM current_fact AS f
                   WHERE f.ticker = s.ticker AND f.price_date = s.session_date) AS is_filled
FROM (
    SELECT spans.ticker, c.cal_date AS session_date
    FROM (SELECT ticker, min(price_date) AS first_date, max(price_date) AS last_date
          FROM current_fact GROUP BY ticker) AS spans
    JOIN trading_calendar AS c
      ON c.cal_date BETWEEN spans.first_date AND spans.last_date AND c.status IN ('open', 'half_day')
) AS s
"""
