"""Keys, signals, categories and display labels of the price fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertape.functions.numeric import as_column

# Text written for a NULL field inside the hashed surrogate key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# The three momentum labels and the five daily-return labels.
MOMENTUM_SIGNALS = ["above_ma30", "below_ma30", "at_ma30"]
RETURN_CATEGORIES = ["strong_up", "up", "flat", "down", "strong_down"]


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-', NULL written as a placeholder."""
    parts = [F.coalesce(as_column(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def momentum_signal(close: str | Column, ma_30: str | Column) -> Column:
    """Close against the rounded 30-row mean."""
    close, ma_30 = as_column(close), as_column(ma_30)
    return (F.when(close > ma_30, F.lit("above_ma30"))
            .when(close < ma_30, F.lit("below_ma30"))
            .otherwise(F.lit("at_ma30")))


def return_category(r: str | Column, strong: float = 2) -> Column:
    """Bands of the rounded daily return; a NULL return falls to strong_down."""
    r = as_column(r)
    return (F.when(r > strong, F.lit("strong_up"))
            .when(r > 0, F.lit("up"))
            .when(r == 0, F.lit("flat"))
            .when(r > -strong, F.lit("down"))
            .otherwise(F.lit("strong_down")))


def fixed_text(c: str | Column, places: int) -> Column:
    """A decimal as plain text with exactly ``places`` decimals, rounded half away from zero."""
    c = as_column(c)
    from pyspark.sql import types as T
    return F.round(c, places).cast(T.DecimalType(38, places)).cast("string")


def price_label(close: str | Column) -> Column:
    return F.concat(F.lit("$"), fixed_text(close, 2))


def return_label(r: str | Column) -> Column:
    return F.concat(fixed_text(r, 2), F.lit("%"))


def total_return_label(cum: str | Column) -> Column:
    return F.concat(F.lit("Total return: "), fixed_text(cum, 1), F.lit("%"))
