"""Tables kept by month, where one commit replaces whole months.

Each write puts its rows into a new folder, ``data/<run>/month_start=<day>``. A small numbered
index, one row per month, then names the folder that holds each month. Readers take the newest
complete index, so a write that stops half-way changes nothing, and no stored file is ever
overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "month_start"
#: The month of rows without a date, which sorts before all others.
NO_MONTH = ""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders inside ``path``, none where it does not exist."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def latest_version(spark: SparkSession, table: str) -> str | None:
    """The highest numbered complete version folder of a versioned table."""
    names = [n for n in folder_names(spark, table) if n.startswith("v")]
    done = [n for n in names if path_exists(spark, f"{table}/{n}/_SUCCESS")]
    return f"{table}/{max(done)}" if done else None


def next_version(spark: SparkSession, table: str) -> str:
    """The folder of a new version. A number once used, even by a write that stopped, is not used again."""
    number = max((int(n[1:]) for n in folder_names(spark, table) if n.startswith("v")), default=0) + 1
    return f"{table}/v{number:08d}"


def stored_months(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each month, as the newest complete index has it; a month is its first day as text."""
    latest = latest_version(spark, f"{table}/index")
    return {r.month: r.folder for r in spark.read.parquet(latest).collect()} if latest else {}


def read_months(spark: SparkSession, table: str, schema: T.StructType,
                wanted: Callable[[str], bool] = lambda month: True) -> DataFrame:
    """The rows of the wanted months; the files of other months are not opened."""
    folders = [f"{table}/{folder}" for month, folder in sorted(stored_months(spark, table).items()) if wanted(month)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_months(rows: DataFrame, table: str, date: str, replaced: Callable[[str], bool]) -> None:
    """Make ``rows`` the whole content of the replaced months.

    A replaced month without rows leaves the table. ``rows`` may be read from the table itself.
    They are gathered by month before they are written, so that a month gets a few large files
    instead of one from every task; Spark splits a large month over several tasks.
    """
    spark, run = rows.sparkSession, f"data/{uuid.uuid4().hex[:12]}"
    rows.withColumn(MONTH, F.trunc(date, "month")).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(f"{table}/{run}")
    months = {m: folder for m, folder in stored_months(spark, table).items() if not replaced(m)}
    for name in folder_names(spark, f"{table}/{run}"):
        if name.startswith(f"{MONTH}="):
            month = name.removeprefix(f"{MONTH}=")
            months[NO_MONTH if month.startswith("__") else month] = f"{run}/{name}"
    index = spark.createDataFrame(sorted(months.items()), "month string, folder string")
    index.coalesce(1).write.parquet(next_version(spark, f"{table}/index"))
