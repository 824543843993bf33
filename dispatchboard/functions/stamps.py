"""Text stamps.

A stamp is ``yyyyMMddHHmmss`` in local wall time, usually followed by a short
suffix.  Stamps are compared as text, never parsed, so that a look-back
filter stays a plain string comparison that scans can push down.  Because
stamps are local wall time, they misorder across a daylight-saving change;
this is a property of the source system, kept as it is.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_LENGTH = 14


def as_datetime(as_of: datetime | str) -> datetime:
    """Accept a ``datetime`` or an ISO text such as ``2026-02-03 10:00:00``."""
    if isinstance(as_of, datetime):
        return as_of
    return datetime.fromisoformat(str(as_of))


def cutoff_stamp(as_of: datetime | str, minutes: int) -> str:
    """``as_of`` minus ``minutes`` as 14 digits, computed in wall time."""
    return (as_datetime(as_of) - timedelta(minutes=minutes)).strftime("%Y%m%d%H%M%S")


def cutoff_column(as_of: Column, minutes: int) -> Column:
    """Column form of :func:`cutoff_stamp` for a TIMESTAMP_NTZ column."""
    wall = (as_of - F.make_dt_interval(mins=F.lit(minutes))).cast("string")  # no time zone
    return F.translate(F.substring(wall, 1, 19), "-: ", "")


def stamp_prefix(stamp: Column) -> Column:
    """First 14 characters of a stamp (the whole value when shorter)."""
    return F.substring(stamp, 1, STAMP_LENGTH)


def stamp_suffix(stamp: Column) -> Column:
    """Characters after the 14th, NULL when there are none."""
    return F.when(F.length(stamp) > STAMP_LENGTH, F.substring(stamp, STAMP_LENGTH + 1, 1 << 30))


def parse_stamp(stamp: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a stamp whose first 14 characters are a
    valid date and time; NULL otherwise.  The suffix never matters.

    Built from its parts with ``try_make_timestamp_ntz`` so that no time zone
    is involved and impossible dates give NULL; second 60 is rejected
    explicitly because ``make_timestamp`` would roll it into the next minute.
    """
    p = stamp_prefix(stamp)

    def part(start: int, length: int) -> Column:
        return F.substring(p, start, length).cast("int")

    digits = p.rlike("^[0-9]{14}$")
    return F.when(
        digits & (part(13, 2) <= 59),
        F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                 part(11, 2), part(13, 2)),
    )


def is_valid_stamp(stamp: Column) -> Column:
    """True when a stamp is 14 digits of a real date-time plus at most two
    upper-case ASCII letters; NULL for a NULL stamp."""
    return stamp.rlike("^[0-9]{14}[A-Z]{0,2}\\z") & parse_stamp(stamp).isNotNull()
