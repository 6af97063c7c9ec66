"""Calendar expressions: UTC dates of instants, calendar parts and strict date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000

# A watch date is accepted only in this shape: four-digit year, then month and day of one or two digits.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def utc_date(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone.

    Instants (``TimestampType``) are converted through their epoch microseconds;
    wall-clock timestamps (``TimestampNTZType``) are already zone-free.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(c)
    # Whole numbers only: a double cannot hold the microseconds of far-future instants.
    micros = F.unix_micros(c)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def sunday_week(col: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53.

    Days before the year's first Sunday are week 0; each Sunday starts the next
    week. ``dayofweek`` counts Sunday as 1, so the week is
    ``(dayofyear + 7 - dayofweek) div 7``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.floor((F.dayofyear(c) + F.lit(7) - F.dayofweek(c)) / F.lit(7)).cast("long")


def date_parts(col: Column | str, week_mode: str = "sunday") -> list[Column]:
    """Year, month, day, quarter and week of a date, as 64-bit integers.

    ``week_mode`` is ``'sunday'`` (weeks start on Sunday, 0 to 53, see
    ``sunday_week``) or ``'iso'`` (ISO 8601 weeks, 1 to 53).
    """
    c = F.col(col) if isinstance(col, str) else col
    if week_mode == "sunday":
        week = sunday_week(c)
    elif week_mode == "iso":
        week = F.weekofyear(c).cast("long")
    else:
        raise ValueError(f"week_mode must be 'sunday' or 'iso', not {week_mode!r}")
    return [
        F.year(c).cast("long").alias("year"),
        F.month(c).cast("long").alias("month"),
        F.dayofmonth(c).cast("long").alias("day"),
        F.quarter(c).cast("long").alias("quarter"),
        week.alias("week"),
    ]


def strict_date(col: Column | str) -> Column:
    """Parse text as a date only when the whole text is ``Y-M-D``.

    ``'2023-5-4'`` becomes 2023-05-04. Anything else is NULL: empty text,
    ``'unknown'``, ``'2023-05'``, ``'14/05/2023'``, a time part, outer spaces,
    or a day that does not exist such as 2023-02-30.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(STRICT_DATE_PATTERN), c.try_cast("date"))
