"""Per-bar metrics: daily return, trailing means and cumulative return.

Each series is one exact ticker string (NULL is one series), ordered by
price_date, loaded_at, close_price, volume, open_price, high_price, low_price,
price_range and mid_price ascending with NULL last. 'Previous' and 'N rows'
follow that order, not the calendar, and short frames still count.

Two plans give the same rows:

* ``bar_metrics`` works on raw deliveries, where one series can hold a large
  share of all rows. It numbers rows with a range sort and runs the windows
  over bounded blocks (see ``tickertape.operators.series``).
* ``bar_metrics_by_ticker`` works on current bars, at most one per ticker and
  date, so a series is bounded by the number of calendar days and a plain
  per-ticker window is balanced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.numeric import WHOLE, exact_mean, percent_change, rounded_volume, to_cents
from tickertape.operators import series as S
from tickertape.operators.staging import STAGED_COLUMNS

# Trailing window lengths, in rows, of the three price means and the volume mean.
MEAN_ROWS = (7, 30, 90)
VOLUME_ROWS = 30

METRIC_COLUMNS = [
    "price_date", "ticker", "open_price", "high_price", "low_price", "close_price", "volume",
    "price_range", "mid_price", "daily_return_pct", "ma_7", "ma_30", "ma_90", "avg_volume_30",
    "price_vs_ma30", "cumulative_return_pct", "loaded_at",
]

SERIES_ORDER = ["price_date", "loaded_at", "close_price", "volume", "open_price",
                "high_price", "low_price", "price_range", "mid_price"]


def series_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in SERIES_ORDER]


def _finish(df: DataFrame, sums: dict[int, tuple[Column, Column]], vol: tuple[Column, Column],
            prev_close: str, first_close: str, extra: list[str]) -> DataFrame:
    close = F.col("close_price")
    mean30 = F.try_divide(sums[30][0], sums[30][1])
    out = [F.col(c) for c in STAGED_COLUMNS[:-1]]
    out.append(percent_change(close, F.col(prev_close)).alias("daily_return_pct"))
    for n in MEAN_ROWS:
        out.append(exact_mean(*sums[n]).alias(f"ma_{n}"))
    out.append(rounded_volume(*vol).alias("avg_volume_30"))
    out.append(to_cents(close - mean30).alias("price_vs_ma30"))
    out.append(percent_change(close, F.col(first_close)).alias("cumulative_return_pct"))
    out.append(F.col("loaded_at"))
    return df.select(*out, *[F.col(c) for c in extra])


def bar_metrics(staged: DataFrame, keep_sequence: bool = False,
                block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Metrics of every staged bar, balanced however large one series is.

    With ``keep_sequence`` the result keeps ``_seq``, the row's global position
    in series order, for callers that need the series' last row.
    """
    halo = max(max(MEAN_ROWS), VOLUME_ROWS)
    indexed = S.sequence_index(staged, "ticker", series_order())
    blocked = S.with_blocks(indexed, "ticker", halo, block_rows)
    bw = S.block_window()
    stepped = blocked.select(
        "*",
        S.running("close_price").alias("_run_close"),
        S.running("volume").alias("_run_volume"),
        F.row_number().over(bw).alias("_pos"),
        F.lag("close_price", 1).over(bw).alias("_prev_close"),
    )
    sums = {n: S.trailing_sum_and_rows("_run_close", "_pos", n) for n in MEAN_ROWS}
    vol = S.trailing_sum_and_rows("_run_volume", "_pos", VOLUME_ROWS)
    framed = stepped.select(
        "*",
        *[c.alias(f"_sum{n}") for n, (c, _) in sums.items()],
        *[r.alias(f"_rows{n}") for n, (_, r) in sums.items()],
        vol[0].alias("_sumv"), vol[1].alias("_rowsv"),
    ).where(F.col(S.OWN))
    firsts = S.series_firsts(indexed, "ticker", "close_price", "_first_close", block_rows)
    joined = framed.join(firsts, [S.SKEY, S.SNULL, S.BLOCK], "left")
    named = {n: (F.col(f"_sum{n}"), F.col(f"_rows{n}")) for n in MEAN_ROWS}
    return _finish(joined, named, (F.col("_sumv"), F.col("_rowsv")), "_prev_close",
                   "_first_close", [S.SEQ] if keep_sequence else [])


def bar_metrics_by_ticker(staged: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Metrics with one plain window per ticker, for series bounded by the calendar.

    A trailing sum is the running sum less that of so many rows before, so a row costs the same
    whatever the length of the means. Spark would add up all rows of a trailing frame for each row.
    """
    w = Window.partitionBy("ticker").orderBy(*(order or series_order()))
    until_now = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = staged.select(
        "*",
        F.lag("close_price", 1).over(w).alias("_prev_close"),
        F.first("close_price").over(until_now).alias("_first_close"),
        F.row_number().over(w).alias("_pos"),
        F.sum("close_price").over(until_now).alias("_close"),
        F.count("close_price").over(until_now).alias("_closes"),
        F.sum(F.col("volume").cast(WHOLE)).over(until_now).alias("_volume"),
    )
    so_far = F.struct("_close", "_closes", "_volume")
    stepped = running.select("*", *[F.lag(so_far, n).over(w).alias(f"_back{n}") for n in sorted({*MEAN_ROWS, VOLUME_ROWS})])

    def trailing(total: str, n: int) -> Column:
        return F.col(total) - F.coalesce(F.col(f"_back{n}.{total}"), F.lit(0))

    # A close too large for its type is NULL, and a frame of such closes has no mean.
    sums = {n: (F.when(trailing("_closes", n) > 0, trailing("_close", n)), F.least("_pos", F.lit(n))) for n in MEAN_ROWS}
    vol = (trailing("_volume", VOLUME_ROWS), F.least("_pos", F.lit(VOLUME_ROWS)))
    return _finish(stepped, sums, vol, "_prev_close", "_first_close", [])


# Reference SQL over a relation named fact (the price fact), whose rows carry every metric.
BAR_METRICS_SQL = f"SELECT {', '.join(METRIC_COLUMNS)} FROM fact"
