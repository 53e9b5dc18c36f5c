"""Exact decimal arithmetic with ties rounded half away from zero.

Raw prices arrive as doubles. Each is taken to 12 decimal places as a decimal,
and every later step stays in decimals, so means of cents that land exactly on
half a cent round the same way on every engine. Spark's ``round`` on a decimal
rounds half away from zero; ``try_divide`` gives NULL for a zero divisor in
both ANSI and legacy mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(28, 12)
PRICE = T.DecimalType(18, 2)
RATIO4 = T.DecimalType(18, 4)
WHOLE = T.DecimalType(38, 0)


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The double, or NULL when it is NaN (NaN is not NULL in Spark)."""
    c = as_column(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column) -> Column:
    """True for NULL or NaN."""
    c = as_column(c)
    return c.isNull() | F.isnan(c)


def exact(c: str | Column) -> Column:
    """A raw double as decimal(28,12); NaN, infinities and overflow give NULL."""
    return finite(c).try_cast(EXACT)


def to_cents(c: str | Column, scale: int = 2, kind: T.DecimalType = PRICE) -> Column:
    """Round an exact decimal half away from zero and fix its type."""
    return F.round(as_column(c), scale).try_cast(kind)


def price(c: str | Column) -> Column:
    """A raw double price rounded to cents as decimal(18,2)."""
    return to_cents(exact(c))


def percent_change(value: str | Column, base: str | Column) -> Column:
    """(value - base) * 100 / base to 2 places; NULL for a zero or NULL base."""
    value, base = as_column(value), as_column(base)
    return to_cents(F.try_divide((value - base) * F.lit(100), base))


def exact_mean(total: str | Column, rows: str | Column, scale: int = 2,
               kind: T.DecimalType = PRICE) -> Column:
    """sum / count rounded to ``scale`` places; NULL when there are no rows."""
    return to_cents(F.try_divide(as_column(total), as_column(rows)), scale, kind)


def rounded_volume(total: str | Column, rows: str | Column) -> Column:
    """Mean volume rounded half away from zero to a whole number."""
    return F.round(F.try_divide(as_column(total).cast(WHOLE), as_column(rows)), 0).cast("long")
