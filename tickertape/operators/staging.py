"""Staging: keep valid bars, rename columns, round prices to cents.

A raw bar is valid when its close is neither NULL nor NaN and its volume is not
NULL and above zero. Nothing else is filtered: NULL dates or tickers, odd
prices and repeated rows pass through. Invalid rows are never silently lost:
``quarantine_invalid_bars`` returns exactly the rows staging drops, with why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.functions.numeric import exact, finite, is_missing, price, to_cents

STAGED_COLUMNS = [
    "price_date", "ticker", "open_price", "high_price", "low_price", "close_price",
    "volume", "price_range", "mid_price", "loaded_at",
]


def is_valid_bar(close: str = "close", volume: str = "volume") -> Column:
    """Close present and not NaN, volume present and positive."""
    return ~is_missing(close) & F.col(volume).isNotNull() & (F.col(volume) > 0)


def filter_valid_bars(raw: DataFrame) -> DataFrame:
    return raw.where(is_valid_bar())


def rename_bar_columns(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("date").alias("price_date"), "ticker",
        F.col("open").alias("open_price"), F.col("high").alias("high_price"),
        F.col("low").alias("low_price"), F.col("close").alias("close_price"),
        "volume", "loaded_at")


def price_range(high: str = "high", low: str = "low") -> Column:
    """Raw high minus raw low, to cents (not the difference of rounded prices)."""
    return to_cents(exact(high) - exact(low))


def mid_price(high: str = "high", low: str = "low") -> Column:
    """Mean of raw high and raw low, to cents."""
    return to_cents((exact(high) + exact(low)) / 2)


def staged_bars(raw: DataFrame) -> DataFrame:
    """One staged row per valid raw bar, prices rounded half away from zero to cents."""
    return filter_valid_bars(raw).select(
        F.col("date").alias("price_date"),
        "ticker",
        price("open").alias("open_price"),
        price("high").alias("high_price"),
        price("low").alias("low_price"),
        price("close").alias("close_price"),
        "volume",
        price_range().alias("price_range"),
        mid_price().alias("mid_price"),
        "loaded_at",
    )


def quarantine_invalid_bars(raw: DataFrame) -> DataFrame:
    """The raw rows staging drops, unchanged, with the first reason that drops them."""
    reason = (F.when(is_missing("close"), F.lit("close_null"))
              .when(F.col("volume").isNull(), F.lit("volume_null"))
              .otherwise(F.lit("volume_not_positive")))
    return raw.where(~is_valid_bar()).select(*raw.columns, reason.alias("reason"))


# Reference SQL over bar_feed. A raw double is taken to 12 places, then rounded
# half away from zero to cents (DuckDB rounds decimals that way); NaN is NULL.
_EXACT = "CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS DECIMAL(28, 12))"

STAGED_BARS_SQL = f"""
SELECT date AS price_date, ticker,
       CAST(round({_EXACT.format(c="open")}, 2) AS DECIMAL(18, 2)) AS open_price,
       CAST(round({_EXACT.format(c="high")}, 2) AS DECIMAL(18, 2)) AS high_price,
       CAST(round({_EXACT.format(c="low")}, 2) AS DECIMAL(18, 2)) AS low_price,
       CAST(round({_EXACT.format(c="close")}, 2) AS DECIMAL(18, 2)) AS close_price,
       volume,
       CAST(round({_EXACT.format(c="high")} - {_EXACT.format(c="low")}, 2) AS DECIMAL(18, 2)) AS price_range,
       CAST(round(({_EXACT.format(c="high")} + {_EXACT.format(c="low")}) * 0.5, 2) AS DECIMAL(18, 2))
           AS mid_price,
       loaded_at
FROM bar_feed
WHERE close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND volume > 0
"""

QUARANTINE_INVALID_BARS_SQL = """
SELECT date, ticker, open, high, low, close, volume, loaded_at, load_id,
       CASE WHEN close IS NULL OR isnan(close) THEN 'close_null'
            WHEN volume IS NULL THEN 'volume_null'
            ELSE 'volume_not_positive' END AS reason
FROM bar_feed
WHERE close IS NULL OR isnan(close) OR volume IS NULL OR volume <= 0
"""


__all__ = ["finite", "staged_bars", "quarantine_invalid_bars", "is_valid_bar",
           "filter_valid_bars", "rename_bar_columns", "STAGED_COLUMNS"]
