"""Bars made fit for publishing: badly written symbols restored, and every broken rule named."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.operators.audits import strip_space
from tickertape.operators.current import RAW_COLUMNS

PRICES = ["open", "high", "low", "close"]


def repair_ticker_symbols(raw: DataFrame, reference: DataFrame) -> DataFrame:
    """Every raw bar with its symbol as the symbol master spells it, where cleaning leads there.

    Spaces around a symbol and lower-case letters are slips; anything else is left alone. The
    symbols are matched once per distinct value, so that the bars take part in one join only,
    which Spark can split where one ticker holds a large share of them.
    """
    known = reference.select("ticker").distinct()
    values = raw.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    matched = (values.withColumn("_clean", F.upper(strip_space("ticker")))
               .join(known.select("ticker", F.lit(True).alias("_known")), "ticker", "left")
               .join(known.select(F.col("ticker").alias("_clean"), F.lit(True).alias("_repaired")), "_clean", "left"))
    status = F.when(F.col("_known"), "known").when(F.col("_repaired"), "repaired").otherwise("unknown")
    symbols = matched.select(F.col("ticker").alias("_delivered"), "_clean", status.alias("_status"))
    joined = raw.join(symbols, F.col("ticker") == F.col("_delivered"), "left")
    repaired = F.when(F.col("_status") == "repaired", F.col("_clean")).otherwise(F.col("ticker"))
    return joined.select(
        *[repaired.alias(c) if c == "ticker" else F.col(c) for c in RAW_COLUMNS],
        F.col("ticker").alias("delivered_ticker"), F.coalesce("_status", F.lit("missing")).alias("symbol_status"))


def broken_rules() -> Column:
    """The names of all rules that a repaired bar breaks; empty for a bar fit to publish."""
    not_finite = lambda c: F.isnan(c) | F.abs(c).eqNullSafe(F.lit(float("inf")))
    rules = {f"{c}_missing": F.col(c).isNull() for c in ["date", "ticker", *PRICES, "volume", "loaded_at"]}
    rules |= {f"{c}_not_finite": F.col(c).isNotNull() & not_finite(c) for c in PRICES}
    rules |= {"volume_not_positive": F.col("volume") <= 0, "ticker_unlisted": F.col("symbol_status") == "unknown"}
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


# Reference SQL over bar_feed and ticker_reference.
REPAIR_TICKER_SYMBOLS_SQL = r"""
SELECT date, CASE WHEN symbol_status = 'repaired' THEN clean ELSE ticker END AS ticker, open, high, low, close,
       volume, loaded_at, load_id, ticker AS delivered_ticker, symbol_status
FROM (
    SELECT *, CASE WHEN ticker IS NULL THEN 'missing'
                   WHEN ticker IN (SELECT ticker FROM ticker_reference) THEN 'known'
                   WHEN clean IN (SELECT ticker FROM ticker_reference) THEN 'repaired'
                   ELSE 'unknown' END AS symbol_status
    FROM (SELECT *, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS clean FROM bar_feed) AS cleaned
) AS judged
"""

#: The bars fit to publish, with the columns of bar_feed.
CHECKED_BARS_SQL = f"""
SELECT {', '.join(RAW_COLUMNS)} FROM ({REPAIR_TICKER_SYMBOLS_SQL}) AS repaired
WHERE date IS NOT NULL AND volume > 0 AND loaded_at IS NOT NULL AND symbol_status IN ('known', 'repaired')
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
"""
