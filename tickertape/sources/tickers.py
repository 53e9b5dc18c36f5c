"""Tables kept by ticker, where one commit replaces whole tickers in several tables at once.

Each refresh writes the rows of the tickers that it touches into a new folder, one table beside the
other. A small index, one row per ticker, then names the refresh that holds each ticker's rows in
all tables. Readers take the newest complete index. So rows of other tickers are never rewritten, a
refresh that stops half-way changes nothing, and no stored file is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.sources.months import folder_names, latest_version

REFRESH = "refresh"
_INDEX = T.StructType([T.StructField("ticker", T.StringType()), T.StructField(REFRESH, T.LongType())])


def read_index(spark: SparkSession, store: str) -> DataFrame:
    latest = latest_version(spark, f"{store}/index")
    return spark.read.schema(_INDEX).parquet(latest) if latest else spark.createDataFrame([], _INDEX)


def read_tickers(spark: SparkSession, store: str, table: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table. Refreshes that no ticker uses any more are not opened."""
    index = read_index(spark, store)
    used = [r[0] for r in index.select(REFRESH).distinct().collect()]
    if not used:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema, _INDEX[REFRESH]])).option("basePath", f"{store}/{table}")
    return rows.parquet(*[f"{store}/{table}/{REFRESH}={n}" for n in sorted(used)]).join(index, ["ticker", REFRESH]).select(*schema.names)


class Refresh:
    """One refresh of a store: write tables, read them back, then commit."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store = spark, store
        # A number once used, even by a refresh that stopped, is not used again.
        taken = [n.split("=")[-1] for t in folder_names(spark, store) for n in folder_names(spark, f"{store}/{t}")]
        self.number = max((int(n.removeprefix("v")) for n in taken if n.removeprefix("v").isdigit()), default=0) + 1

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        path = f"{self.store}/{table}/{REFRESH}={self.number}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self, tickers: DataFrame) -> None:
        """From now on the tickers have the rows of this refresh, in all tables."""
        kept = read_index(self.spark, self.store).join(tickers, "ticker", "left_anti")
        new = tickers.select("ticker", F.lit(self.number).cast("long").alias(REFRESH))
        kept.unionByName(new).write.parquet(f"{self.store}/index/v{self.number:08d}")
