"""Date expressions: exact text dates, Sunday-based year weeks, UTC day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the end of the text; $ would also stand before a line break that ends it.
EXACT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_date(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; any other layout or an impossible date gives null."""
    t = _col(text)
    return F.when(t.rlike(EXACT_DATE_PATTERN), t.try_cast("date"))


def year_week(date: str | Column) -> Column:
    """Year-week label ``YYYYWW`` with weeks starting on Sunday.

    Week 1 starts on the year's first Sunday; earlier days belong to the last
    week of the previous year.  This is not the ISO week.
    """
    d = _col(date)
    sunday = F.date_sub(d, F.dayofweek(d) - 1)
    return (F.year(sunday) * 100 + F.floor((F.dayofyear(sunday) - 1) / 7) + 1).cast("long")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_micros_of_date(date: str | Column) -> Column:
    """Microseconds since the epoch at UTC midnight of a date."""
    return F.unix_date(_col(date)).cast("long") * MICROS_PER_DAY
