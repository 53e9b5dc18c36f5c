"""Published tables, of which one release replaces several in full at once.

A release writes its tables into a new folder. A small numbered index, one row per table, then names
the folder that holds each. Readers take the newest complete index, so they never see tables of two
runs side by side, a run that stops half-way changes nothing, and no stored file is overwritten or
deleted. Tables that a release leaves out stay as they are. If two releases commit at the same time,
one of them fails and can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickertape.sources.months import latest_version, next_version


def published_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """The path of each published table."""
    latest = latest_version(spark, f"{root}/index")
    return {r.table: f"{root}/{r.folder}" for r in spark.read.parquet(latest).collect()} if latest else {}


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(published_tables(spark, root)[table])


class Release:
    """New tables for ``root``: write them, read them back, then commit all of them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.folder = spark, root, f"data/{uuid.uuid4().hex[:12]}"
        self.written: list[str] = []

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.folder}/{table}"
        rows.write.parquet(path)
        self.written.append(table)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        """From now on readers see the tables of this release."""
        kept = {t: path.removeprefix(f"{self.root}/") for t, path in published_tables(self.spark, self.root).items()}
        folders = kept | {t: f"{self.folder}/{t}" for t in self.written}
        index = self.spark.createDataFrame(sorted(folders.items()), "table string, folder string")
        index.coalesce(1).write.parquet(next_version(self.spark, f"{self.root}/index"))


def publish(rows: DataFrame, root: str, table: str) -> DataFrame:
    """Replace one published table in full and return it as stored."""
    release = Release(rows.sparkSession, root)
    stored = release.write(table, rows)
    release.commit()
    return stored
