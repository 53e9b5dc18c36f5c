"""Wall-clock times that mean the same in every session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(time: dt.datetime) -> Column:
    """A literal without a time zone, to compare with load times."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_hour(time: Column) -> Column:
    """The hour that a time without a zone lies in, also where clocks skip it."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))
