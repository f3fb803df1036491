"""Date helpers for the retail feeds.

The feeds carry week-ending dates as day-first text (``dd/MM/yyyy``). Every
job parses them the same strict way, so a date that one job rejects is
rejected by all of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape of a week_date text: two-digit day, two-digit month,
# four-digit year, separated by slashes.
DAY_FIRST_PATTERN = "dd/MM/yyyy"
DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(text: Column | str, strict: bool = False) -> Column:
    """Parse day-first ``dd/MM/yyyy`` text to a DATE.

    Anything that is not exactly two digits of day, two of month and four of
    year forming a real calendar date gives NULL: single-digit parts, ISO text,
    surrounding spaces, empty text and impossible days such as 31/02.
    Month-first text is read day first when that is a real date.

    With ``strict=True`` a malformed value raises instead of giving NULL,
    which suits feeds that must be rejected as a whole when damaged.
    """
    c = _col(text)
    if strict:
        return F.to_date(c, DAY_FIRST_PATTERN)
    return F.when(c.rlike(DAY_FIRST_SHAPE), F.try_to_date(c, DAY_FIRST_PATTERN))


def parse_date(text: Column | str, fmt: str = DAY_FIRST_PATTERN, strict: bool = False) -> Column:
    """Parse date text with the pattern ``fmt``.

    The default day-first pattern uses the strict shape check of
    :func:`parse_day_first`; any other pattern is applied as Spark's
    datetime pattern. Unparsable text gives NULL, or raises with
    ``strict=True``.
    """
    if fmt == DAY_FIRST_PATTERN:
        return parse_day_first(text, strict)
    c = _col(text)
    return F.to_date(c, fmt) if strict else F.try_to_date(c, fmt)


def unix_day_of(ts: Column | str) -> Column:
    """Calendar day number (days since 1970-01-01) of a timestamp, in UTC.

    Independent of the session time zone.
    """
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date_of(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(unix_day_of(ts))


def loaded_after_days(loaded_at: Column | str, date: Column | str, days: int) -> Column:
    """True when ``loaded_at`` is later than midnight UTC at the start of
    ``date`` plus ``days`` days."""
    limit_micros = (F.unix_date(_col(date)).cast("long") + F.lit(days)) * F.lit(MICROS_PER_DAY)
    return F.unix_micros(_col(loaded_at)) > limit_micros


def midnight_utc(date: Column | str) -> Column:
    """The timestamp of midnight UTC at the start of ``date``."""
    return F.timestamp_micros(F.unix_date(_col(date)).cast("long") * F.lit(MICROS_PER_DAY))
