"""The published marts: the daily price fact and the ticker dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.functions.labels import momentum_signal, return_category, surrogate_key
from tickertape.functions.numeric import PRICE, RATIO4, WHOLE, exact_mean, rounded_volume

FACT_COLUMNS = [
    "stock_price_id", "price_date", "ticker", "open_price", "high_price", "low_price",
    "close_price", "mid_price", "price_range", "volume", "ma_7", "ma_30", "ma_90",
    "avg_volume_30", "daily_return_pct", "cumulative_return_pct", "price_vs_ma30",
    "momentum_signal", "daily_return_category", "loaded_at",
]

DIMENSION_COLUMNS = [
    "ticker_id", "ticker", "company_name", "sector", "exchange", "first_trading_date",
    "last_trading_date", "total_trading_days", "all_time_low", "all_time_high",
    "avg_close_price", "avg_daily_volume", "max_daily_volume", "avg_daily_return_pct",
    "best_day_return_pct", "worst_day_return_pct", "latest_close_price", "total_return_pct",
]

# Every listed ticker is reported on one exchange.
EXCHANGE = "NASDAQ"


def price_fact(metrics: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One fact row per metric row: hashed key, momentum signal and return category."""
    cols: list[Column] = []
    for c in FACT_COLUMNS:
        if c == "stock_price_id":
            cols.append(surrogate_key("price_date", "ticker").alias(c))
        elif c == "momentum_signal":
            cols.append(momentum_signal("close_price", "ma_30").alias(c))
        elif c == "daily_return_category":
            cols.append(return_category("daily_return_pct").alias(c))
        else:
            cols.append(F.col(c))
    return metrics.select(*cols, *[F.col(k) for k in (keep or [])])


def ticker_statistics(metrics: DataFrame, last_by: str | Column) -> DataFrame:
    """Trading span, extremes, volume and return statistics: one partial aggregate per ticker.

    ``last_by`` orders rows within a ticker; the latest values come from the
    greatest one among rows with a price_date.
    """
    last_by = F.col(last_by) if isinstance(last_by, str) else last_by
    latest_key = F.when(F.col("price_date").isNotNull(), last_by)
    r = F.col("daily_return_pct")
    return metrics.groupBy("ticker").agg(
        F.min("price_date").alias("first_trading_date"),
        F.max("price_date").alias("last_trading_date"),
        F.count(F.lit(1)).alias("total_trading_days"),
        F.min("low_price").alias("all_time_low"),
        F.max("high_price").alias("all_time_high"),
        F.sum("close_price").alias("_sum_close"),
        F.sum(F.col("volume").cast(WHOLE)).alias("_sum_volume"),
        F.max("volume").alias("max_daily_volume"),
        F.sum(r).alias("_sum_return"),
        F.count(r).alias("_returns"),
        F.max(r).alias("best_day_return_pct"),
        F.min(r).alias("worst_day_return_pct"),
        F.max_by("close_price", latest_key).alias("latest_close_price"),
        F.max_by("cumulative_return_pct", latest_key).alias("total_return_pct"),
    )


def attach_ticker_attributes(df: DataFrame, reference: DataFrame) -> DataFrame:
    """company_name and sector by exact ticker; unknown tickers keep their row with NULLs.

    Both sides hold one row per ticker, so Spark picks the join (a broadcast when
    the reference is small by its own statistics) without skew.
    """
    lookup = reference.select("ticker", "company_name", "sector")
    return df.join(lookup, "ticker", "left")


def ticker_dimension(metrics: DataFrame, reference: DataFrame,
                     last_by: str | Column = "_seq") -> DataFrame:
    stats = ticker_statistics(metrics, last_by)
    return attach_ticker_attributes(stats, reference).select(
        F.col("ticker").alias("ticker_id"), "ticker", "company_name", "sector",
        F.lit(EXCHANGE).alias("exchange"),
        "first_trading_date", "last_trading_date", "total_trading_days",
        "all_time_low", "all_time_high",
        exact_mean("_sum_close", "total_trading_days").alias("avg_close_price"),
        rounded_volume("_sum_volume", "total_trading_days").alias("avg_daily_volume"),
        "max_daily_volume",
        exact_mean("_sum_return", "_returns", 4, RATIO4).alias("avg_daily_return_pct"),
        "best_day_return_pct", "worst_day_return_pct",
        F.col("latest_close_price").cast(PRICE), F.col("total_return_pct").cast(PRICE),
    )
