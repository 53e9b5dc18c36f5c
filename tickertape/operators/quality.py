"""Declared data checks, compiled to one aggregate per relation, and freshness.

A check spec names a relation, a column and a check: ``not_null`` counts NULL
rows, ``unique`` counts distinct non-NULL values on two or more rows and
``accepted_values`` counts distinct non-NULL values outside a list (a Python
list or a one-column DataFrame). All NULL counts of one relation come from a
single pass; each run evaluates every check, even after a failure.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.functions.labels import MOMENTUM_SIGNALS, RETURN_CATEGORIES
from tickertape.functions.times import wall_clock

REPORT_SCHEMA = T.StructType([
    T.StructField("relation", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
])


@dataclass(frozen=True)
class Check:
    relation: str
    column: str
    check: str
    values: object = None


def declared_suite(accepted_tickers: DataFrame) -> list[Check]:
    """The 31 checks over raw, staged, metrics, fact and dimension data."""
    suite = [Check("raw", c, "not_null") for c in
             ["date", "ticker", "open", "high", "low", "close", "volume", "loaded_at"]]
    suite.append(Check("raw", "ticker", "accepted_values", accepted_tickers))
    suite += [Check("staged", c, "not_null") for c in ["price_date", "ticker", "close_price", "volume"]]
    suite.append(Check("staged", "ticker", "accepted_values", accepted_tickers))
    suite += [Check("metrics", c, "not_null") for c in ["price_date", "ticker"]]
    suite += [Check("fact", c, "not_null") for c in
              ["stock_price_id", "price_date", "ticker", "close_price", "momentum_signal",
               "daily_return_category"]]
    suite.append(Check("fact", "stock_price_id", "unique"))
    suite.append(Check("fact", "momentum_signal", "accepted_values", MOMENTUM_SIGNALS))
    suite.append(Check("fact", "daily_return_category", "accepted_values", RETURN_CATEGORIES))
    suite += [Check("dimension", c, "not_null") for c in
              ["ticker_id", "ticker", "company_name", "latest_close_price"]]
    suite += [Check("dimension", c, "unique") for c in ["ticker_id", "ticker"]]
    return suite


def _row(check: Check, failures) -> DataFrame:
    return failures.select(F.lit(check.relation).alias("relation"),
                           F.lit(check.column).alias("column_name"),
                           F.lit(check.check).alias("check_name"),
                           F.col("failures").cast("long"))


def _not_null_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"c{i}") for i, c in enumerate(checks)])
    stacked = ", ".join(f"'{c.relation}', '{c.column}', 'not_null', c{i}" for i, c in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {stacked}) as "
                             "(relation, column_name, check_name, failures)")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values found on two or more rows, one row with ``failures``."""
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                .where(F.col("count") > 1))
    return repeated.agg(F.count(F.lit(1)).alias("failures"))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside the accepted list or table."""
    present = df.where(F.col(column).isNotNull()).select(F.col(column).alias("_v")).distinct()
    if isinstance(values, DataFrame):
        accepted = values.select(F.col(values.columns[0]).alias("_v")).distinct()
        outside = present.join(accepted, "_v", "left_anti")
    else:
        outside = present.where(~F.col("_v").isin(list(values)))
    return outside.agg(F.count(F.lit(1)).alias("failures"))


def run_checks(relations: dict[str, DataFrame], suite: list[Check]) -> DataFrame:
    """Failures per check: relation, column_name, check_name, failures."""
    parts = []
    for name, df in relations.items():
        mine = [c for c in suite if c.relation == name]
        nulls = [c for c in mine if c.check == "not_null"]
        if nulls:
            parts.append(_not_null_checks(df, nulls))
        for c in mine:
            if c.check == "unique":
                parts.append(_row(c, check_unique(df, c.column)))
            elif c.check == "accepted_values":
                parts.append(_row(c, check_accepted_values(df, c.column, c.values)))
    return reduce(DataFrame.unionByName, parts)


def with_status(report: DataFrame) -> DataFrame:
    status = F.when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass"))
    return report.select("relation", "column_name", "check_name",
                         F.col("failures").cast("long").alias("failures"), status.alias("status"))


class ChecksFailed(RuntimeError):
    """Raised after a run whose report holds at least one failed check."""

    def __init__(self, failed: list[tuple]):
        super().__init__(f"{len(failed)} data checks failed: {failed}")
        self.failed = failed


def gate(report: DataFrame) -> DataFrame:
    """Collect the small report (one row per check) and raise when any check failed."""
    rows = report.collect()
    failed = [(r.relation, r.column_name, r.check_name, r.failures) for r in rows if r.status == "fail"]
    if failed:
        raise ChecksFailed(failed)
    return report


# Freshness limits on the newest load time.
WARN_AFTER = dt.timedelta(hours=24)
ERROR_AFTER = dt.timedelta(hours=48)


def freshness_status(newest, as_of: dt.datetime, warn_after=WARN_AFTER, error_after=ERROR_AFTER):
    """'error' past the error limit or without a load time, 'warn' past the warn limit, else 'pass'."""
    return (F.when(newest.isNull(), F.lit("error"))
            .when(newest < wall_clock(as_of - error_after), F.lit("error"))
            .when(newest < wall_clock(as_of - warn_after), F.lit("warn"))
            .otherwise(F.lit("pass")))


def age_seconds(newest, as_of: dt.datetime):
    """Whole seconds from ``newest`` to ``as_of``, negative when newest is later."""
    return F.timestamp_diff("SECOND", newest, wall_clock(as_of)).cast("long")


def check_freshness(df: DataFrame, column: str, as_of: dt.datetime,
                    warn_after=WARN_AFTER, error_after=ERROR_AFTER) -> DataFrame:
    """One row: newest load time, its age and pass, warn or error."""
    newest = df.agg(F.max(column).alias("max_loaded_at"))
    m = F.col("max_loaded_at")
    return newest.select(m, age_seconds(m, as_of).alias("age_seconds"),
                         freshness_status(m, as_of, warn_after, error_after).alias("status"))


def freshness_by_key(df: DataFrame, key: str, column: str, as_of: dt.datetime,
                     warn_after=WARN_AFTER, error_after=ERROR_AFTER) -> DataFrame:
    """The freshness rule per non-NULL key instead of over the whole table."""
    newest = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(column).alias("max_loaded_at"))
    m = F.col("max_loaded_at")
    return newest.select(key, m, age_seconds(m, as_of).alias("age_seconds"),
                         freshness_status(m, as_of, warn_after, error_after).alias("status"))


def empty_report(spark: SparkSession) -> DataFrame:
    return with_status(spark.createDataFrame([], REPORT_SCHEMA))
