"""What changed and when: versions of each bar, and differences between two states of the fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.times import wall_clock
from tickertape.operators.current import VERSION_COLUMNS, delivery_rank
from tickertape.operators.marts import FACT_COLUMNS


def bar_version_history(raw: DataFrame) -> DataFrame:
    """Every version of each ticker and date's bar, with the time span in which it was current.

    The newest delivery wins, so the bar known at a load time is the best one of that load time.
    One candidate per ticker, date and load time is left before the windows run; their number is
    that of the deliveries of one bar.
    """
    keyed = raw.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("loaded_at").isNotNull())
    known = keyed.groupBy("ticker", "date", "loaded_at").agg(
        F.max_by(F.struct(*VERSION_COLUMNS, "load_id"), delivery_rank()).alias("_bar"))
    known = known.select("ticker", "date", "loaded_at", F.struct(*[f"_bar.{c}" for c in VERSION_COLUMNS]).alias("_values"), "_bar.load_id")
    w = Window.partitionBy("ticker", "date").orderBy("loaded_at")
    changed = known.withColumn("_before", F.lag("_values").over(w)).where(~F.col("_values").eqNullSafe(F.col("_before")))
    valid_to = F.lead("loaded_at").over(w)
    return changed.select(
        "ticker", "date", F.row_number().over(w).cast("int").alias("version"), "_values.*", "load_id",
        F.col("loaded_at").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def late_tickers(raw: DataFrame, since: dt.datetime) -> DataFrame:
    """The tickers of bars that landed after ``since`` or at an unknown time."""
    return new_bars(raw, since).where(F.col("ticker").isNotNull()).select("ticker").distinct()


def new_bars(raw: DataFrame, since: dt.datetime) -> DataFrame:
    return raw.where(F.col("loaded_at").isNull() | (F.col("loaded_at") > wall_clock(since)))


def known_bars(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    return raw.where(F.col("loaded_at") <= wall_clock(as_of))


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that turn one state of the fact into another: added, removed and changed ones.

    Both states have one row per ticker and date. A removed row carries its old values, the others
    their new ones.
    """
    old = before.select(F.struct(*FACT_COLUMNS).alias("_old"), F.col("ticker").alias("_t"), F.col("price_date").alias("_d"))
    new = after.select(F.struct(*FACT_COLUMNS).alias("_new"), "ticker", "price_date")
    both = new.join(old, (F.col("ticker") == F.col("_t")) & (F.col("price_date") == F.col("_d")), "full_outer")
    differs = [F.when(~F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in FACT_COLUMNS]
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    found = both.select(change.alias("change"), F.array_compact(F.array(*differs)).alias("_columns"), F.coalesce("_new", "_old").alias("_row"))
    return found.where(F.size("_columns") > 0).select(
        "change", F.when(F.col("change") == "changed", F.col("_columns")).alias("changed_columns"), "_row.*")


# Reference SQL: the versions over bar_feed, and the changes over the facts before and after.
BAR_VERSION_HISTORY_SQL = """
WITH known AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, date, loaded_at
            ORDER BY load_id DESC NULLS LAST, CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
                     volume DESC NULLS LAST, CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
                     CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
                     CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST) AS newest
        FROM bar_feed WHERE ticker IS NOT NULL AND date IS NOT NULL AND loaded_at IS NOT NULL) AS ranked
    WHERE newest = 1
),
compared AS (
    SELECT *, (open, high, low, close, volume) IS DISTINCT FROM
              lag((open, high, low, close, volume)) OVER (PARTITION BY ticker, date ORDER BY loaded_at) AS is_new
    FROM known
)
SELECT ticker, date, CAST(row_number() OVER w AS INTEGER) AS version, open, high, low, close, volume, load_id,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM compared WHERE is_new
WINDOW w AS (PARTITION BY ticker, date ORDER BY loaded_at)
"""

_DIFFERS = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in FACT_COLUMNS)
_VALUES = ", ".join(f"CASE WHEN n.ticker IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in FACT_COLUMNS)
FACT_CHANGES_SQL = f"""
SELECT change, CASE WHEN change = 'changed' THEN differing END AS changed_columns, {', '.join(FACT_COLUMNS)}
FROM (
    SELECT CASE WHEN o.ticker IS NULL THEN 'added' WHEN n.ticker IS NULL THEN 'removed' ELSE 'changed' END AS change,
           list_filter([{_DIFFERS}], lambda c: c IS NOT NULL) AS differing, {_VALUES}
    FROM fact_after AS n FULL OUTER JOIN fact_before AS o ON n.ticker = o.ticker AND n.price_date = o.price_date
) AS compared
WHERE len(differing) > 0
"""
