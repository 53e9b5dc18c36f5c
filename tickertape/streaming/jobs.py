"""Streams over landed bar files, checkpointed so a restart neither loses nor repeats rows.

The source is the landing location of bar files read with the declared raw
schema. Every query runs with a checkpoint location; ``available_now`` runs
drain what has landed and stop, which is how a scheduled job and the tests use
them, while a long-running deployment passes its own trigger.

* Staging appends to a Parquet file sink, which commits each micro-batch
  exactly once.
* The current-bar upsert merges each micro-batch into the month partitions it
  touches with an idempotent maximum, so a batch replayed after a stop changes
  nothing and a batch costs the months it touches, not the whole table. The
  latest bar per ticker (one row per ticker) is rewritten as a numbered version.
* Monitoring counts keep one partial aggregate per micro-batch, written under
  the batch id (a replay overwrites the same folder), and the report combines
  the partials. No row is dropped for lateness: there is no watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.functions.numeric import finite, is_missing
from tickertape.functions.times import start_of_hour
from tickertape.operators.staging import is_valid_bar, staged_bars
from tickertape.plans.incremental import merge_into
from tickertape.sources.months import latest_version, path_exists, read_months
from tickertape.sources.tables import RAW_BARS


def read_landed_bars(spark: SparkSession, landing: str, pattern: str = "*.parquet",
                     files_per_batch: int | None = 1) -> DataFrame:
    """Bar files landing in ``landing``, a folder or a path pattern, whose names match ``pattern``.

    A micro-batch takes files_per_batch of them, or with None all that landed since the last one.
    """
    stream = spark.readStream.schema(RAW_BARS).option("pathGlobFilter", pattern)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(landing)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def stream_staged_bars(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       pattern: str = "*.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Append the staged rows of newly landed files to a Parquet table."""
    staged = staged_bars(read_landed_bars(spark, landing, pattern, files_per_batch))
    _run(staged.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", target).outputMode("append"))
    return spark.read.parquet(target)


def _versioned_merge(table: str, merge: Callable[[DataFrame, DataFrame], DataFrame]):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = f"{table}/v{batch_id + 1:08d}"
        if path_exists(spark, f"{done}/_SUCCESS"):
            return
        latest = latest_version(spark, table)
        current = spark.read.parquet(latest) if latest else None
        merged = merge(current, batch) if current is not None else merge(batch.limit(0), batch)
        merged.write.mode("overwrite").parquet(done)
    return apply


def stream_current_bars(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       pattern: str = "*.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Upsert every micro-batch into the current-bar table, newest delivery winning."""
    _run(read_landed_bars(spark, landing, pattern, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, batch_id: merge_into(batch.sparkSession, batch, table)))
    return read_months(spark, table, RAW_BARS)


LATEST_COLUMNS = ["ticker", "date", "close", "volume", "loaded_at", "load_id"]


def latest_valid_bars(rows: DataFrame) -> DataFrame:
    """Per ticker, the valid bar greatest in (date, loaded_at, load_id, close, volume)."""
    valid = rows.where(is_valid_bar() & F.col("ticker").isNotNull() & F.col("date").isNotNull())
    rank = F.struct("date", "loaded_at", "load_id", finite("close").alias("c"), "volume")
    picked = valid.groupBy("ticker").agg(F.max_by(F.struct(*LATEST_COLUMNS), rank).alias("_b"))
    return picked.select(*[F.col(f"_b.{c}").alias(c) for c in LATEST_COLUMNS])


def stream_latest_bar_per_ticker(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       pattern: str = "*.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Keep the latest valid bar of every ticker as bars stream in."""
    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        keep = batch.select(*LATEST_COLUMNS)
        return latest_valid_bars(current.select(*LATEST_COLUMNS).unionByName(keep))
    stream = read_landed_bars(spark, landing, pattern, files_per_batch)
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_versioned_merge(table, merge)))
    return spark.read.parquet(latest_version(spark, table))


def _partials(table: str, partial: Callable[[DataFrame], DataFrame]):
    def apply(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return apply


def hourly_partials(rows: DataFrame) -> DataFrame:
    """Per load hour, load and ticker: rows and missing closes (exact, mergeable counts)."""
    timed = rows.where(F.col("loaded_at").isNotNull())
    return timed.groupBy(start_of_hour(F.col("loaded_at")).alias("window_start"),
                         "load_id", "ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_missing("close")).alias("null_close"))


def hourly_report(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start").agg(
        F.sum("rows").alias("rows"), F.count_distinct("load_id").alias("loads"),
        F.count_distinct("ticker").alias("tickers"), F.sum("null_close").alias("null_close"))


def stream_load_volume_hourly(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       pattern: str = "*.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Rows, loads, tickers and missing closes per hour of load time."""
    _run(read_landed_bars(spark, landing, pattern, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(_partials(table, hourly_partials)))
    return hourly_report(spark.read.parquet(table).drop("batch_id"))


def quality_partials(rows: DataFrame) -> DataFrame:
    bad_close = is_missing("close")
    bad_volume = F.col("volume").isNull() | (F.col("volume") <= 0)
    return rows.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad_close).alias("null_close"),
        F.count_if(bad_volume).alias("bad_volume"), F.count_if(F.col("date").isNull()).alias("null_date"),
        F.count_if(F.col("ticker").isNull()).alias("null_ticker"),
        F.count_if(bad_close | bad_volume).alias("invalid"))


def quality_report_from(partials: DataFrame) -> DataFrame:
    cols = ["rows", "null_close", "bad_volume", "null_date", "null_ticker", "invalid"]
    return partials.groupBy("load_id").agg(*[F.sum(c).cast("long").alias(c) for c in cols])


def stream_batch_quality_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       pattern: str = "*.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Per delivery, rows failing staging or the raw not-null checks."""
    _run(read_landed_bars(spark, landing, pattern, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(_partials(table, quality_partials)))
    return quality_report_from(spark.read.parquet(table).drop("batch_id"))


# Reference SQL of each stream's final result over all of bar_feed.

STREAM_LATEST_BAR_PER_TICKER_SQL = """
SELECT ticker, date, close, volume, loaded_at, load_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker
                                 ORDER BY date DESC, loaded_at DESC NULLS LAST, load_id DESC NULLS LAST,
                                          close DESC, volume DESC) AS rn
    FROM bar_feed
    WHERE close IS NOT NULL AND NOT isnan(close) AND volume > 0 AND ticker IS NOT NULL AND date IS NOT NULL
) AS ranked
WHERE rn = 1
"""

STREAM_LOAD_VOLUME_HOURLY_SQL = """
SELECT CAST(date_trunc('hour', loaded_at) AS TIMESTAMP) AS window_start, count(*) AS "rows",
       count(DISTINCT load_id) AS loads, count(DISTINCT ticker) AS tickers,
       count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS null_close
FROM bar_feed WHERE loaded_at IS NOT NULL
GROUP BY 1
"""

STREAM_BATCH_QUALITY_COUNTS_SQL = """
SELECT load_id, count(*) AS "rows",
       count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS null_close,
       count(*) FILTER (WHERE volume IS NULL OR volume <= 0) AS bad_volume,
       count(*) FILTER (WHERE date IS NULL) AS null_date,
       count(*) FILTER (WHERE ticker IS NULL) AS null_ticker,
       count(*) FILTER (WHERE close IS NULL OR isnan(close) OR volume IS NULL OR volume <= 0) AS invalid
FROM bar_feed
GROUP BY load_id
"""
