"""One job per published query: ``job(spark, data_dir)`` returns its DataFrame.

``data_dir`` holds the landed input tables as ``<name>.parquet``. Jobs that
publish a table return its stored rows. They publish into the folder that the session
setting ``spark.tickertape.tables`` names, where ``sources.releases.read_published`` finds the
newest tables, or else into a fresh folder inside the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators import (audits, catalog, comovement, current, dashboard, history, learning, portfolios, quality, repairs,
                                  returns, technicals)
from tickertape.operators.marts import ticker_dimension as dimension_of
from tickertape.operators.metrics import METRIC_COLUMNS
from tickertape.operators.metrics import bar_metrics as metrics_of
from tickertape.operators.staging import quarantine_invalid_bars as quarantine_of
from tickertape.operators.staging import staged_bars as staged_of
from tickertape.operators.series import SEQ
from tickertape.plans import pipeline, refreshes
from tickertape.session import published_dir, run_dir, table_path
from tickertape.sources.months import MONTH
from tickertape.sources.releases import Release, publish
from tickertape.sources.tables import landed_bars, read_input
from tickertape.streaming import jobs as streams

# Reporting times used by the published freshness, history and staleness queries.
FRESHNESS_AS_OF = dt.datetime(2027, 1, 9, 6, 0, 0)
HISTORY_AS_OF = dt.datetime(2027, 1, 5, 0, 0, 0)
STALE_AS_OF_DATE = dt.date(2026, 12, 31)
STALE_SESSIONS = 5
LAST_REFRESH = dt.datetime(2027, 1, 5, 0, 0, 0)
INCREMENTAL_CUTOFF = dt.date(2026, 7, 1)
# Bars before this date train the direction classifier; later bars are held out.
CLASSIFIER_TRAIN_BEFORE = dt.date(2025, 1, 1)


# Reference SQL of the parameterised queries, over the landed tables, with the
# parameters above written in.

INGEST_RAW_BARS_SQL = "SELECT date, ticker, open, high, low, close, volume, loaded_at, load_id FROM bar_feed"

_FRESHNESS_STATUS_SQL = """CASE WHEN age_seconds IS NULL OR age_seconds > 172800 THEN 'error'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END"""

SOURCE_FRESHNESS_SQL = f"""
SELECT max_loaded_at, age_seconds, {_FRESHNESS_STATUS_SQL} AS status
FROM (SELECT max(loaded_at) AS max_loaded_at,
             CAST(trunc(epoch(TIMESTAMP '{FRESHNESS_AS_OF}') - epoch(max(loaded_at))) AS BIGINT) AS age_seconds
      FROM bar_feed) AS newest
"""

FRESHNESS_BY_TICKER_SQL = f"""
SELECT ticker, max_loaded_at, age_seconds, {_FRESHNESS_STATUS_SQL} AS status
FROM (SELECT ticker, max(loaded_at) AS max_loaded_at,
             CAST(trunc(epoch(TIMESTAMP '{FRESHNESS_AS_OF}') - epoch(max(loaded_at))) AS BIGINT) AS age_seconds
      FROM bar_feed WHERE ticker IS NOT NULL GROUP BY ticker) AS newest
"""

BARS_AS_OF_LOAD_TIME_SQL = pipeline.sql_text("current_bars").replace(
    "FROM bar_feed", f"FROM (SELECT * FROM bar_feed WHERE loaded_at <= TIMESTAMP '{HISTORY_AS_OF}') AS bar_feed")

INCREMENTAL_FACT_REFRESH_SQL = (f"SELECT * FROM ({pipeline.sql_text('price_fact')}) AS fact "
                                f"WHERE price_date > DATE '{INCREMENTAL_CUTOFF}'")

STALE_TICKERS_REPORT_SQL = f"""
WITH last_bars AS (
    SELECT ticker, max(date) AS last_bar_date FROM bar_feed
    WHERE close IS NOT NULL AND NOT isnan(close) AND volume > 0 AND ticker IS NOT NULL AND date IS NOT NULL
      AND date <= DATE '{STALE_AS_OF_DATE}'
    GROUP BY ticker
),
counted AS (
    SELECT l.ticker, l.last_bar_date,
           (SELECT count(*) FROM trading_calendar c
            WHERE c.status IN ('open', 'half_day') AND c.cal_date > l.last_bar_date
              AND c.cal_date <= DATE '{STALE_AS_OF_DATE}') AS sessions_missed
    FROM last_bars l
)
SELECT * FROM counted WHERE sessions_missed >= {STALE_SESSIONS}
"""

_CURRENT_BARS_BEFORE_SQL = pipeline.sql_text("current_bars").replace(
    "FROM bar_feed", f"FROM (SELECT * FROM bar_feed WHERE loaded_at <= TIMESTAMP '{LAST_REFRESH}') AS bar_feed")

FACT_CHANGE_FEED_SQL = (
    f"WITH fact_after AS ({pipeline.over_current_fact('SELECT * FROM current_fact')}),\n"
    f"fact_before AS ({pipeline.fact_over(_CURRENT_BARS_BEFORE_SQL)})\n{history.FACT_CHANGES_SQL}")

APPLY_NEW_LOADS_SQL = (
    f"WITH current_bars AS ({pipeline.sql_text('current_bars')}),\ncurrent_bars_before AS ({_CURRENT_BARS_BEFORE_SQL}),\n"
    f"fact AS ({pipeline.over_current_fact('SELECT * FROM current_fact')}),\n"
    f"current_dimension AS (SELECT * FROM ({pipeline.sql_text('ticker_dimension')}) AS d)\n"
    f"SELECT * FROM ({refreshes.APPLY_LOADS_SQL.format(since=LAST_REFRESH)}) AS report")

PUBLISH_CHECKED_MARTS_SQL = pipeline.fact_over(
    pipeline.sql_text("current_bars").replace("FROM bar_feed", f"FROM ({repairs.CHECKED_BARS_SQL}) AS checked"))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bar_feed")


def _reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ticker_reference")


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trading_calendar")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "dashboard_requests")


def ingest_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload: the raw table becomes exactly the landed rows."""
    landed = landed_bars(spark, table_path(data_dir, "bar_feed.parquet"))
    return publish(landed, published_dir(spark, "raw"), "stock_prices")


def staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_of(_raw(spark, data_dir))


def bar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_of(staged_of(_raw(spark, data_dir)))


def price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(pipeline.build_fact(_raw(spark, data_dir)), published_dir(spark, "marts"), "fct_stock_prices")


def ticker_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = pipeline.build_dimension(_raw(spark, data_dir), _reference(spark, data_dir))
    return publish(dim, published_dir(spark, "marts"), "dim_tickers")


def _write_marts(release: Release, raw: DataFrame, reference: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the fact once, then derive the dimension from the stored fact."""
    fact = release.write("fct_stock_prices", pipeline.build_fact(raw))
    return fact, release.write("dim_tickers", dimension_of(fact, reference, last_by=pipeline.series_last_key()))


def quality_report(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """All 31 checks. With ``fail``, a run in which any check fails raises ``ChecksFailed`` with all that do."""
    raw, reference = _raw(spark, data_dir), _reference(spark, data_dir)
    fact, dimension = _write_marts(Release(spark, run_dir(spark, "checked")), raw, reference)
    report = pipeline.quality_report(raw, fact, dimension, reference)
    return quality.gate(publish(report, run_dir(spark, "checked"), "quality_report")) if fail else report


def refresh_marts_run(spark: SparkSession, data_dir: str, target_root: str, fail: bool = True) -> DataFrame:
    """Reload raw bars, rebuild both marts over them, then run the checks and gate.

    All tables and the report are rebuilt in full and published at once. So a stopped run leaves
    those of the last one, and a run started again, or a second run, ends with the same tables. The
    gate raises after they are published.
    """
    reference, release = _reference(spark, data_dir), Release(spark, target_root)
    raw = release.write("stock_prices", landed_bars(spark, table_path(data_dir, "bar_feed.parquet")))
    fact, dimension = _write_marts(release, raw, reference)
    report = release.write("quality_report", pipeline.quality_report(raw, fact, dimension, reference))
    release.commit()
    return quality.gate(report) if fail else report


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh; returns the check report (raising when a check fails is ``refresh_marts_run``)."""
    return refresh_marts_run(spark, data_dir, published_dir(spark, "refresh"), fail=False)


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertape.plans.incremental import replace_after
    target = table_path(published_dir(spark, "incremental"), "fct_stock_prices_by_month")
    return replace_after(spark, _raw(spark, data_dir), target, INCREMENTAL_CUTOFF)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_freshness(_raw(spark, data_dir), "loaded_at", FRESHNESS_AS_OF)


def freshness_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.freshness_by_key(_raw(spark, data_dir), "ticker", "loaded_at", FRESHNESS_AS_OF)


def upsert_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickertape.plans.incremental import merge_into
    target = table_path(published_dir(spark, "current"), "current_bars_by_month")
    return merge_into(spark, _raw(spark, data_dir), target)


def bars_as_of_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.bars_as_of(_raw(spark, data_dir), HISTORY_AS_OF)


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.restatement_audit(_raw(spark, data_dir))


def duplicate_bars_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.duplicate_bars_report(_raw(spark, data_dir))


def repair_ticker_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw bars with badly written symbols restored to the symbol master's spelling."""
    return repairs.repair_ticker_symbols(_raw(spark, data_dir), _reference(spark, data_dir))


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each bar with the time span in which it was current."""
    return history.bar_version_history(_raw(spark, data_dir))


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the loads since the last refresh changed in the current fact, row by row.

    Only tickers with such loads can differ, so only their series are built.
    """
    raw = _raw(spark, data_dir)
    touched = raw.join(history.late_tickers(raw, LAST_REFRESH), "ticker", "left_semi")
    return history.fact_changes(pipeline.current_fact(history.known_bars(touched, LAST_REFRESH)), pipeline.current_fact(touched))


def apply_new_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the tables of the last refresh up to date with the loads since, and report each ticker's changes."""
    raw, reference = _raw(spark, data_dir), _reference(spark, data_dir)
    store = run_dir(spark, "current-store")
    refreshes.apply_loads(history.known_bars(raw, LAST_REFRESH), reference, store)
    return refreshes.apply_loads(history.new_bars(raw, LAST_REFRESH), reference, store)


def publish_checked_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and repair bars, quarantine what fails, publish fact and dimension from the rest."""
    return refreshes.publish_checked(_raw(spark, data_dir), _reference(spark, data_dir), run_dir(spark, "checked-marts"))[0]


def serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, then answer every dashboard request from them."""
    root = run_dir(spark, "dashboard")
    marts = Release(spark, root)
    fact = marts.write("fct_stock_prices", pipeline.build_fact_with_position(_raw(spark, data_dir)))
    marts.write("dim_tickers", dimension_of(fact, _reference(spark, data_dir)))
    marts.commit()
    return refreshes.serve_panels(root, _requests(spark, data_dir), table_path(root, "panels"))


def current_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.current_fact(_raw(spark, data_dir))


def current_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(current_fact_rows(spark, data_dir), published_dir(spark, "current"), "fct_current_prices")


def current_ticker_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = pipeline.current_dimension(current_fact_rows(spark, data_dir), _reference(spark, data_dir))
    return publish(dim, published_dir(spark, "current"), "dim_current_tickers")


def quarantine_invalid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(quarantine_of(_raw(spark, data_dir)), published_dir(spark, "quarantine"), "invalid_bars")


def batch_manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.batch_manifest_reconciliation(read_input(spark, data_dir, "load_batches"), _raw(spark, data_dir))


def unexpected_tickers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unexpected_tickers_report(_raw(spark, data_dir), _reference(spark, data_dir))


def stale_tickers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.stale_tickers_report(_raw(spark, data_dir), _calendar(spark, data_dir),
                                       STALE_AS_OF_DATE, STALE_SESSIONS)


def missing_sessions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.missing_sessions_report(_raw(spark, data_dir), _calendar(spark, data_dir))


def off_calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.off_calendar_bars(_raw(spark, data_dir), _calendar(spark, data_dir))


def ohlc_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.ohlc_consistency_check(_raw(spark, data_dir))


def approx_distinct_tickers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.approx_distinct_tickers_per_day(_raw(spark, data_dir))


def ticker_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.ticker_coverage_by_year(current_fact_rows(spark, data_dir), _calendar(spark, data_dir))


def _columns(spark: SparkSession, fact: DataFrame, columns: list[str]) -> DataFrame:
    """The named fact columns stored once, for queries that scan them several times.

    Catalyst drops the metrics that none of them needs before anything is written.
    """
    return Release(spark, run_dir(spark, "columns")).write("fact", fact.select(*columns))


def _fact_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return _columns(spark, pipeline.build_fact_with_position(_raw(spark, data_dir)), list(columns))


def dashboard_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_fact_load(pipeline.build_fact(_raw(spark, data_dir)))


# The fact has the tickers, dates and volumes of the staged bars, so these queries skip its metrics.

def dashboard_ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.distinct_tickers(staged_bars(spark, data_dir))


def dashboard_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.date_bounds(staged_bars(spark, data_dir))


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.volume_series(staged_bars(spark, data_dir), _requests(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.request_validation(_requests(spark, data_dir), staged_bars(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact_columns(spark, data_dir, "ticker", "price_date", "close_price", "daily_return_pct", "cumulative_return_pct", SEQ)
    return dashboard.latest_snapshot(fact, _requests(spark, data_dir), position=SEQ)


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact_columns(spark, data_dir, "ticker", "price_date", "close_price", "ma_7", "ma_30", "ma_90")
    return dashboard.price_series(fact, _requests(spark, data_dir))


def cumulative_return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact_columns(spark, data_dir, "ticker", "price_date", "cumulative_return_pct")
    return dashboard.cumulative_return_series(fact, _requests(spark, data_dir))


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table of each dashboard request: its tickers' figures over their whole history."""
    dimension = pipeline.build_dimension(_raw(spark, data_dir), _reference(spark, data_dir))
    return dashboard.ticker_summary(dimension, _requests(spark, data_dir))


def popular_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.popular_tickers(_requests(spark, data_dir), _reference(spark, data_dir))


def request_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.request_correlation_matrix(_current_columns(spark, data_dir, "daily_return_pct"), _requests(spark, data_dir))


# Analytics over current bars: one valid bar per ticker and date.

def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current fact as a plan, of which each query computes only what it reads."""
    return current_fact_rows(spark, data_dir)


def _current_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return _columns(spark, current_fact_rows(spark, data_dir), ["ticker", "price_date", *columns])


def rolling_volatility_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.rolling_volatility(_current(spark, data_dir), 30)


def bollinger_bands_20(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.bollinger_bands(_current(spark, data_dir), 20)


def average_true_range_14(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.average_true_range(_current(spark, data_dir), 14)


def fifty_two_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.fifty_two_week_range(_current(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.volume_spikes(_current(spark, data_dir))


def opening_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.opening_gaps(_current(spark, data_dir))


def volume_weighted_price_20(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.volume_weighted_price(_current(spark, data_dir), 20)


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.moving_average_crossovers(_current(spark, data_dir))


def momentum_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.momentum_streaks(_current(spark, data_dir))


def fill_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.fill_missing_sessions(_current_columns(spark, data_dir, "close_price"), audits.session_days(_calendar(spark, data_dir)))


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.exponential_moving_averages(_current(spark, data_dir))


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    return technicals.rsi(_current(spark, data_dir))


def daily_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.daily_market_breadth(_current(spark, data_dir))


def sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.sector_daily_returns(_current(spark, data_dir), _reference(spark, data_dir))


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.sector_summary(_current(spark, data_dir), _reference(spark, data_dir))


def top_movers_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.top_movers(_current(spark, data_dir), 5)


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.weekly_bars(_current(spark, data_dir))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.monthly_bars(_current(spark, data_dir))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.monthly_returns(_current(spark, data_dir))


def annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.annual_returns(_current(spark, data_dir))


def sector_rotation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.sector_rotation(returns.monthly_returns(_current(spark, data_dir)), _reference(spark, data_dir))


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.equal_weight_index(_current(spark, data_dir))


def return_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_category_counts(_current(spark, data_dir))


def risk_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.risk_return_summary(_current(spark, data_dir))


def rolling_beta_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 60-bar beta of each ticker's daily returns to the benchmark index."""
    return returns.rolling_benchmark_beta(_current_columns(spark, data_dir, "daily_return_pct"), 60, 20)


def annual_excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _current_columns(spark, data_dir, "close_price")
    return returns.annual_excess_returns(returns.annual_returns(fact), fact)


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of holding only stocks above their 30-row mean, against holding all."""
    return portfolios.momentum_backtest(_current(spark, data_dir))


def request_portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each dashboard request's tickers did together over its range, against the benchmark index."""
    return portfolios.request_portfolio_performance(_current_columns(spark, data_dir, "daily_return_pct"), _requests(spark, data_dir))


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stocks whose daily returns move most closely with each stock's."""
    return comovement.similar_tickers(_current_columns(spark, data_dir, "daily_return_pct"))


def sector_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean correlation of daily returns within and across sectors per year."""
    return comovement.sector_correlation_matrix(_current_columns(spark, data_dir, "daily_return_pct"), _reference(spark, data_dir))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five common factors behind the stocks' daily returns, and each stock's loadings."""
    return comovement.market_factors(_current_columns(spark, data_dir, "daily_return_pct"))


def data_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, NULLs, distinct values and range of every column in the five relations."""
    raw, reference = _raw(spark, data_dir), _reference(spark, data_dir)
    fact, dimension = _write_marts(Release(spark, run_dir(spark, "catalog")), raw, reference)
    return catalog.data_catalog({"raw": raw, "staged": staged_of(raw), "fact": fact, "dimension": dimension},
                                parts={"metrics": ("fact", METRIC_COLUMNS)})


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.max_drawdown(_current(spark, data_dir))


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.drawdown_series(_current(spark, data_dir))


def beta_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.beta_to_benchmark(_current_columns(spark, data_dir, "daily_return_pct"))


def relative_strength_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.relative_strength(_current_columns(spark, data_dir, "cumulative_return_pct"))


def rolling_benchmark_correlation_60(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.rolling_benchmark_correlation(_current_columns(spark, data_dir, "daily_return_pct"), 60)


def value_at_risk_95(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.value_at_risk(_current(spark, data_dir), 0.95)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.approx_return_quantiles(_current(spark, data_dir))


def kmeans_return_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.kmeans_return_profiles(_current(spark, data_dir))


def return_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.return_direction_classifier(_current(spark, data_dir), CLASSIFIER_TRAIN_BEFORE)


# Streams: the landed bar files are the stream source; each run gets fresh
# output and checkpoint folders in the shared folder and drains what has landed.
# A micro-batch takes all files that wait, so a backlog is merged into a table once,
# not once per file.

def _landed_bars(data_dir: str) -> str:
    """The landed bars, a file or a folder of part files. A stream takes a single file only by a pattern."""
    return table_path(data_dir, "{bar_feed}.parquet")


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_dir(spark, job)
    return table_path(root, "table"), table_path(root, "checkpoint")


def stream_ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_staged_bars(spark, _landed_bars(data_dir), *_stream_dirs(spark, "stream-staged"), files_per_batch=None)


def stream_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_current_bars(spark, _landed_bars(data_dir), *_stream_dirs(spark, "stream-current"), files_per_batch=None)


def current_bars_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed current bars with the month by which they are stored."""
    return stream_current_bars(spark, data_dir).withColumn(MONTH, F.trunc("date", "month"))


def stream_load_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_load_volume_hourly(spark, _landed_bars(data_dir), *_stream_dirs(spark, "stream-hourly"), files_per_batch=None)


def stream_latest_bar_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_latest_bar_per_ticker(spark, _landed_bars(data_dir), *_stream_dirs(spark, "stream-latest"), files_per_batch=None)


def stream_batch_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_batch_quality_counts(spark, _landed_bars(data_dir), *_stream_dirs(spark, "stream-quality"), files_per_batch=None)


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily price fact, without publishing it."""
    return pipeline.build_fact(_raw(spark, data_dir))

