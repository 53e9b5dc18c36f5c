"""Composed pipelines over DataFrames: marts, current marts and the daily refresh."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.operators.current import current_bars
from tickertape.operators.marts import price_fact, ticker_dimension
from tickertape.operators.metrics import MEAN_ROWS, SERIES_ORDER, VOLUME_ROWS, bar_metrics, bar_metrics_by_ticker
from tickertape.operators.quality import declared_suite, run_checks, with_status
from tickertape.operators.series import SEQ
from tickertape.operators.staging import STAGED_BARS_SQL, STAGED_COLUMNS, staged_bars


def series_last_key() -> Column:
    """Orders a ticker's stored fact rows as the metric series does, NULL last."""
    return F.struct(*[F.struct(F.col(c).isNull(), F.col(c)).alias(c) for c in SERIES_ORDER])


def build_fact(raw: DataFrame) -> DataFrame:
    return price_fact(bar_metrics(staged_bars(raw)))


def build_fact_with_position(raw: DataFrame) -> DataFrame:
    """The price fact plus ``_seq``, each row's place in series order, for readers that need the last row."""
    return price_fact(bar_metrics(staged_bars(raw), keep_sequence=True), keep=[SEQ])


def build_dimension(raw: DataFrame, reference: DataFrame) -> DataFrame:
    return ticker_dimension(bar_metrics(staged_bars(raw), keep_sequence=True), reference)


def current_fact(raw: DataFrame) -> DataFrame:
    """The price fact over current bars: one valid bar per ticker and date, ordered by date."""
    staged = staged_bars(current_bars(raw))
    return price_fact(bar_metrics_by_ticker(staged, [F.col("price_date").asc_nulls_last()]))


def current_dimension(fact: DataFrame, reference: DataFrame) -> DataFrame:
    return ticker_dimension(fact, reference, last_by="price_date")


def quality_report(raw: DataFrame, fact: DataFrame, dimension: DataFrame, reference: DataFrame) -> DataFrame:
    """All 31 checks; metric rows are the fact's rows, which carry every metric column."""
    relations = {"raw": raw, "staged": staged_bars(raw), "metrics": fact, "fact": fact, "dimension": dimension}
    return with_status(run_checks(relations, declared_suite(reference.select("ticker"))))


def bars_needed_after(staged: DataFrame, cutoff: dt.date) -> DataFrame:
    """The staged bars from which all metrics after ``cutoff`` follow, not the whole history.

    These are the later bars, the longest trailing window's worth of bars before them, and each
    series' first bar, on which cumulative returns build. Spark keeps the last bars of each ticker
    while it reads, before it shuffles anything.
    """
    later = staged.where(F.col("price_date") > F.lit(cutoff))
    earlier = staged.where(F.col("price_date") <= F.lit(cutoff))
    window = max(*MEAN_ROWS, VOLUME_ROWS)
    newest_first = Window.partitionBy("ticker").orderBy(*[F.col(c).desc_nulls_first() for c in SERIES_ORDER])
    last = earlier.withColumn("_back", F.row_number().over(newest_first)).where(F.col("_back") <= window).drop("_back")
    bar = F.struct(*STAGED_COLUMNS)
    first = earlier.groupBy("ticker").agg(F.count(F.lit(1)).alias("_bars"), F.min_by(bar, series_last_key()).alias("_bar"))
    return later.unionByName(last).unionByName(first.where(F.col("_bars") > window).select("_bar.*"))


def fact_after(raw: DataFrame, cutoff: dt.date) -> DataFrame:
    """Fact rows dated after ``cutoff``, equal to those of a full rebuild."""
    needed = bars_needed_after(staged_bars(raw), cutoff)
    return price_fact(bar_metrics(needed)).where(F.col("price_date") > F.lit(cutoff))


_SQL_DIR = Path(__file__).resolve().parent.parent / "operators"


def sql_text(name: str) -> str:
    """A reference query stored beside the operators, as text."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def over_current_fact(query: str) -> str:
    """Reference SQL of ``query`` over relations current_bars and current_fact built from bar_feed.

    The current fact is the price fact's SQL applied to current bars; ``query``
    reads the relation named current_fact (or current_bars).
    """
    fact = sql_text("price_fact").replace("FROM bar_feed", "FROM current_bars")
    return (f"WITH current_bars AS ({sql_text('current_bars')}),\n"
            f"current_fact AS ({fact})\n"
            f"SELECT * FROM ({query}) AS answer")


def fact_over(bars: str) -> str:
    """The price fact's SQL over the bars that the given query returns."""
    return sql_text("price_fact").replace("FROM bar_feed", f"FROM ({bars}) AS bars")


def over_price_fact(query: str) -> str:
    """Reference SQL of ``query`` over a relation named fact: the price fact's SQL over bar_feed."""
    return f"WITH fact AS ({sql_text('price_fact')})\nSELECT * FROM ({query}) AS answer"


def _quality_report_sql() -> str:
    """Reference SQL of the 31 checks over bar_feed and ticker_reference."""

    def not_null(relation: str, table: str, column: str) -> str:
        return (f"SELECT '{relation}' AS relation, '{column}' AS column_name, 'not_null' AS check_name, "
                f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {table}")

    def unique(relation: str, column: str) -> str:
        return (f"SELECT '{relation}', '{column}', 'unique', count(*) FROM "
                f"(SELECT {column} FROM {relation} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)")

    def accepted(relation: str, table: str, column: str, allowed: str) -> str:
        return (f"SELECT '{relation}', '{column}', 'accepted_values', count(DISTINCT {column}) FROM {table} "
                f"WHERE {column} IS NOT NULL AND {column} NOT IN ({allowed})")

    known = "SELECT ticker FROM ticker_reference WHERE ticker IS NOT NULL"
    checks = [not_null("raw", "bar_feed", c)
              for c in ["date", "ticker", "open", "high", "low", "close", "volume", "loaded_at"]]
    checks.append(accepted("raw", "bar_feed", "ticker", known))
    checks += [not_null("staged", "staged", c) for c in ["price_date", "ticker", "close_price", "volume"]]
    checks.append(accepted("staged", "staged", "ticker", known))
    checks += [not_null("metrics", "fact", c) for c in ["price_date", "ticker"]]
    checks += [not_null("fact", "fact", c) for c in
               ["stock_price_id", "price_date", "ticker", "close_price", "momentum_signal", "daily_return_category"]]
    checks.append(unique("fact", "stock_price_id"))
    checks.append(accepted("fact", "fact", "momentum_signal", "'above_ma30', 'below_ma30', 'at_ma30'"))
    checks.append(accepted("fact", "fact", "daily_return_category",
                           "'strong_up', 'up', 'flat', 'down', 'strong_down'"))
    checks += [not_null("dimension", "dimension", c)
               for c in ["ticker_id", "ticker", "company_name", "latest_close_price"]]
    checks += [unique("dimension", c) for c in ["ticker_id", "ticker"]]
    union = "\nUNION ALL\n".join(checks)
    return (f"WITH fact AS ({sql_text('price_fact')}),\n"
            f"staged AS ({STAGED_BARS_SQL}),\n"
            f"dimension AS (SELECT * FROM ({sql_text('ticker_dimension')}) AS d)\n"
            f"SELECT relation, column_name, check_name, failures,\n"
            f"       CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status\n"
            f"FROM ({union}) AS checks")


QUALITY_REPORT_SQL = _quality_report_sql()
