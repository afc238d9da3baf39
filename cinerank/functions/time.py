"""Calendar months of epoch-second timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` of an epoch-second count, as TIMESTAMP_NTZ.

    Built on timestamp_ntz arithmetic so that the session time zone plays no part.
    """
    utc = F.timestamp_add("SECOND", epoch_seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def year_month(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """``year * 100 + month`` of an epoch-second timestamp in zone ``tz``, as int.

    In UTC the calendar day is plain integer arithmetic on the epoch (a DATE
    carries no zone), which is cheaper than building a timestamp.  A day beyond
    the calendar gives NULL.
    """
    if tz == "UTC":
        t = F.date_from_unix_date(F.floor(epoch_seconds / 86400).try_cast("int"))
    else:
        t = local_time(epoch_seconds, tz)
    return (F.year(t) * 100 + F.month(t)).cast("int")
