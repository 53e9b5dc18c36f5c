"""Stored tables brought up to date: a fact refreshed after a cutoff and a merged current-bar table.

Neither table is overwritten in place. Both are kept by month: a refresh of the fact commits the
months after the cutoff at once, and a merge of bars those that the batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators.current import RAW_COLUMNS, merge_current_bars
from tickertape.plans import pipeline
from tickertape.sources.months import read_months, replace_months, stored_months
from tickertape.sources.tables import RAW_BARS


def replace_after(spark: SparkSession, raw: DataFrame, target: str, cutoff: dt.date) -> DataFrame:
    """Replace the stored fact rows dated after ``cutoff``; return them as stored.

    A missing table is first built in full. Rows up to the cutoff are never rewritten except
    for being copied unchanged within the cutoff's own month. Later months that the raw bars
    no longer have leave the table.
    """
    if not stored_months(spark, target):
        replace_months(pipeline.build_fact(raw), target, "price_date", lambda month: True)
    since = cutoff.replace(day=1).isoformat()
    fresh = pipeline.fact_after(raw, cutoff)
    kept = read_months(spark, target, fresh.schema, lambda month: month == since).where(F.col("price_date") <= F.lit(cutoff))
    replace_months(fresh.unionByName(kept), target, "price_date", lambda month: month >= since)
    return read_months(spark, target, fresh.schema, lambda month: month >= since).where(F.col("price_date") > F.lit(cutoff))


def merge_into(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Upsert a batch of deliveries into the current-bar table and return the whole table.

    Only the months that the batch touches are read and written, and they are committed at once.
    Their list is bounded by the calendar. Merging is idempotent, so a batch applied again after a
    stop at any point ends with the same rows.
    """
    keyed = batch.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).select(*RAW_COLUMNS)
    touched = {r[0].isoformat() for r in keyed.select(F.trunc("date", "month")).distinct().collect()}
    if touched:
        stored = read_months(spark, table, RAW_BARS, touched.__contains__)
        replace_months(merge_current_bars(stored, keyed), table, "date", touched.__contains__)
    return read_months(spark, table, RAW_BARS)
