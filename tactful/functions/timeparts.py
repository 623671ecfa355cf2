"""Time bucketing that does not depend on the session time zone.

Days and hours are UTC clock periods computed from the instant itself, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_US)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
