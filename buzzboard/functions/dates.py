"""Day and time expressions.

The feed writes publication times as ``yyyyMMddHHmmss``. Two readings exist:

* the *strict* reading accepts exactly fourteen ASCII digits that form a real date and
  time and gives its calendar date (the mention job's typed read);
* the *sliced* reading takes the first eight characters as ``yyyyMMdd`` and accepts
  them when they form a real date (the record job's substring).

Both never throw: anything else is NULL, so callers decide whether to drop the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_TIME_FORMAT = "yyyyMMddHHmmss"
#: Digits of a time or day; there is no year 0000.
_FOURTEEN_DIGITS = r"^(?!0000)[0-9]{14}\z"
_EIGHT_DIGITS = r"^(?!0000)[0-9]{8}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_day(c: str | Column) -> Column:
    """Calendar date of a value that is exactly ``yyyyMMddHHmmss`` and a real date-time."""
    c = _col(c)
    return F.when(c.rlike(_FOURTEEN_DIGITS), F.try_to_date(c, FEED_TIME_FORMAT))


def sliced_day(c: str | Column) -> Column:
    """Date read from the first eight characters as ``yyyyMMdd``; NULL unless a real date."""
    head = F.substring(_col(c), 1, 8)
    return F.when(head.rlike(_EIGHT_DIGITS), F.try_to_date(head, "yyyyMMdd"))


def strict_time(c: str | Column) -> Column:
    """Wall-clock timestamp (no time zone) of a strict ``yyyyMMddHHmmss`` value, else NULL."""
    c = _col(c)
    return F.when(strict_day(c).isNotNull(), F.to_timestamp_ntz(c, F.lit(FEED_TIME_FORMAT)))


def segment_time(segment: str | Column) -> Column:
    """Wall-clock time encoded in the 14 leading digits of a segment file name."""
    return strict_time(F.substring(_col(segment), 1, 14))


def epoch_minutes(c: str | Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a strict ``yyyyMMddHHmmss`` value.

    Computed from the digits, so the result never depends on the session time zone.
    """
    c = _col(c)
    day = strict_day(c)
    hours = F.substring(c, 9, 2).cast("bigint")
    minutes = F.substring(c, 11, 2).cast("bigint")
    days = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("bigint")
    return F.when(day.isNotNull(), days * 1440 + hours * 60 + minutes)


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a strict ``yyyyMMddHHmmss`` value."""
    c = _col(c)
    return epoch_minutes(c) * 60 + F.substring(c, 13, 2).cast("bigint")
