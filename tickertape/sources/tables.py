"""Declared schemas and scans.

Every input is read with a declared schema, never inferred, so a file whose
column cannot be read as its declared type fails the read instead of landing
NULLs, and so does a landed file that lacks a column.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.session import table_path

RAW_BARS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("load_id", T.LongType()),
])

TICKER_REFERENCE = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
])

LOAD_BATCHES = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("watchlist", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("declared_rows", T.LongType()),
])

TRADING_CALENDAR = T.StructType([
    T.StructField("cal_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

DASHBOARD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("moving_averages", T.ArrayType(T.StringType())),
])

SCHEMAS = {
    "bar_feed": RAW_BARS,
    "ticker_reference": TICKER_REFERENCE,
    "load_batches": LOAD_BATCHES,
    "trading_calendar": TRADING_CALENDAR,
    "dashboard_requests": DASHBOARD_REQUESTS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the landed input tables under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, f"{name}.parquet"))


def scan_raw_bars(spark: SparkSession, location: str) -> DataFrame:
    """The nine raw bar columns of landed bar files or of the raw table."""
    return spark.read.schema(RAW_BARS).parquet(location)


class MissingColumns(ValueError):
    """Raised when a landed file lacks a declared column, which would otherwise read as NULLs."""


def landed_bars(spark: SparkSession, landed: str) -> DataFrame:
    """The rows of landed bar files, each of which must have all nine columns.

    One aggregate finds the files with a column that holds no value at all, and only their own
    schemas are looked at. A column that is there but holds only NULLs is fine.
    """
    bars = scan_raw_bars(spark, landed)
    values = bars.groupBy(F.col("_metadata.file_path").alias("_file")).agg(*[F.count(c).alias(c) for c in RAW_BARS.names])
    for row in values.where(reduce(or_, [F.col(c) == 0 for c in RAW_BARS.names])).select("_file").toLocalIterator():
        missing = set(RAW_BARS.names) - {c.lower() for c in spark.read.parquet(row["_file"]).columns}
        if missing:
            raise MissingColumns(f"{row['_file']} lacks {', '.join(sorted(missing))}")
    return bars


FACT_EXTRACT = [
    "price_date", "ticker", "open_price", "high_price", "low_price", "close_price", "volume",
    "daily_return_pct", "cumulative_return_pct", "ma_7", "ma_30", "ma_90",
    "momentum_signal", "daily_return_category",
]
