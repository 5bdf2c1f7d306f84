"""Clock arithmetic on zone-less times, the same in every session time zone.

Spark's ``date_trunc`` and ``timestampdiff`` read a zone-less time in the
session's zone, where an hour may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
DAY = 86_400 * SECOND


def clock_micros(time: Column) -> Column:
    """Microseconds of a zone-less time since 1970."""
    minutes = (F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * (60 * SECOND) + (F.extract(F.lit("SECOND"), time) * SECOND).cast("long")


def clock_hour(time: Column) -> Column:
    """The start of a zone-less time's clock hour."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))
