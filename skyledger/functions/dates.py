"""Date and time helpers, all independent of the session time zone."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
_REFERENCE_LEAP_YEAR = 2000


def parse_compact_date(text: Column) -> Column:
    """Parse a date in strict yyyyMMdd format, returning null if it is invalid."""
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"^(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def truncate_to_month(date_col: str = "observation_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def within_months(months: Collection[date], date_col: str) -> Column:
    """Build a range filter from the first to the last of `months`, for Parquet filter pushdown."""
    if not months:
        return F.lit(False)
    first, last = (
        F.lit(month.isoformat()).cast("date") for month in (min(months), max(months))
    )
    return F.col(date_col).between(first, F.last_day(last))


def day_of_leap_year(date_col: str = "observation_date") -> Column:
    """Return the day of year (1 to 366) that the date's month and day would have in a leap year."""
    return F.dayofyear(
        F.make_date(
            F.lit(_REFERENCE_LEAP_YEAR), F.month(date_col), F.dayofmonth(date_col)
        )
    )


def season_angle(date_col: str = "observation_date") -> Column:
    """Return the date's phase in the annual cycle, in radians."""
    return F.dayofyear(date_col) * (2 * math.pi / DAYS_PER_YEAR)


def day_bitmask_agg(
    date_col: str = "observation_date", where: Column | None = None
) -> Column:
    """Aggregate one month's dates, optionally filtered by `where`, into a day-of-month bitmask.

    A single integer per month is cheap to merge, shuffle and count.
    """
    bit = F.expr(f"shiftleft(1L, dayofmonth({date_col}))")
    return F.coalesce(F.bit_or(bit if where is None else F.when(where, bit)), F.lit(0))


def bitmask_contains_day(bitmask_col: str, date_col: str) -> Column:
    """Check whether a `day_bitmask_agg` mask includes the date's day. False for a null mask."""
    return F.coalesce(F.bit_get(bitmask_col, F.dayofmonth(date_col)) == 1, F.lit(False))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two `timestamp_ntz` values."""
    # `timestamp_diff` uses the session time zone and would be an hour off across a DST transition.
    seconds = (end - start).cast("decimal(18, 6)")
    return seconds.cast("double") / 3600


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the stored tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
