"""Current bars: one bar per exact (ticker, date), the newest delivery winning.

The winner is the row greatest in (loaded_at, load_id, close, volume, open,
high, low), with NULL lowest and NaN ranked with NULL. Picking it is a
``max_by`` aggregate: partial aggregation keeps one candidate per key on each
map task before the shuffle, so a key delivered thousands of times costs no
more than one delivered once. Because the pick is a maximum, merging loads in
any order, or one load twice, gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.numeric import finite
from tickertape.functions.times import wall_clock

RAW_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume", "loaded_at", "load_id"]
VERSION_COLUMNS = ["open", "high", "low", "close", "volume"]


def delivery_rank() -> Column:
    """Struct ordering deliveries of one bar: newest first when taking the maximum."""
    return F.struct(
        F.col("loaded_at"), F.col("load_id"), finite("close").alias("c"), F.col("volume"),
        finite("open").alias("o"), finite("high").alias("h"), finite("low").alias("l"))


def current_bars(raw: DataFrame) -> DataFrame:
    """The newest delivery of every (ticker, date) with both present, columns unchanged."""
    keyed = raw.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    picked = keyed.groupBy("ticker", "date").agg(
        F.max_by(F.struct(*[F.col(c) for c in RAW_COLUMNS]), delivery_rank()).alias("_bar"))
    return picked.select(*[F.col(f"_bar.{c}").alias(c) for c in RAW_COLUMNS])


def merge_current_bars(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of deliveries into a current-bar table.

    A pair is inserted when new and replaced only by a row that wins the
    delivery order, so the merge is idempotent and order-independent.
    """
    return current_bars(current.select(*RAW_COLUMNS).unionByName(batch.select(*RAW_COLUMNS)))


def bars_as_of(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current bars as they were known at ``as_of``: only deliveries landed by then."""
    known = raw.where(F.col("loaded_at").isNotNull() & (F.col("loaded_at") <= wall_clock(as_of)))
    return current_bars(known)


def _version() -> Column:
    return F.struct(*[F.col(c) for c in VERSION_COLUMNS])


def sent_again(raw: DataFrame) -> DataFrame:
    """All rows of each (ticker, date) that has several.

    Most bars come once. Without them the distinct counts of the audits, for which Spark copies
    every row several times, stay small.
    """
    keyed = raw.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    rows = F.count(F.lit(1)).over(Window.partitionBy("ticker", "date"))
    return keyed.withColumn("_rows", rows).where(F.col("_rows") >= 2).drop("_rows")


def restatement_audit(raw: DataFrame) -> DataFrame:
    """Bars re-sent by later deliveries with different values."""
    audit = sent_again(raw).groupBy("ticker", "date").agg(
        F.count_distinct("load_id").alias("deliveries"),
        F.count_distinct(_version()).alias("versions"),
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return audit.where((F.col("deliveries") >= 2) & (F.col("versions") >= 2))


def duplicate_bars_report(raw: DataFrame) -> DataFrame:
    """Every (ticker, date) delivered more than once: loads, versions and exact repeats."""
    report = sent_again(raw).groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("load_id").alias("loads"),
        F.count_distinct(_version()).alias("versions"),
        F.count_distinct(F.struct(*[F.col(c) for c in RAW_COLUMNS])).alias("_distinct_rows"),
    )
    return report.select("ticker", "date", "rows", "loads", "versions",
                         (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"))


# Reference SQL of the delivery audits over bar_feed; a row tuple compares NULL
# equal to NULL and NaN equal to NaN, as the Spark struct keys do.

RESTATEMENT_AUDIT_SQL = """
SELECT * FROM (
    SELECT ticker, date, count(DISTINCT load_id) AS deliveries,
           count(DISTINCT (open, high, low, close, volume)) AS versions, count(*) AS "rows",
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM bar_feed WHERE ticker IS NOT NULL AND date IS NOT NULL
    GROUP BY ticker, date
) AS audit
WHERE deliveries >= 2 AND versions >= 2
"""

DUPLICATE_BARS_REPORT_SQL = """
SELECT ticker, date, count(*) AS "rows", count(DISTINCT load_id) AS loads,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       count(*) - count(DISTINCT (date, ticker, open, high, low, close, volume, loaded_at, load_id))
           AS exact_repeats
FROM bar_feed WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY ticker, date
HAVING count(*) >= 2
"""
